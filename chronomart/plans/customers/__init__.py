"""Customer pipelines built on the orders table."""
