"""Rental listings, where each listing expands to one row per night of the coming year."""
