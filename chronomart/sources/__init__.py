"""Readers for source tables, and readers and writers for warehouse tables."""
