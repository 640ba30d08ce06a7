"""Data quality checks to run on the sources before a load."""
