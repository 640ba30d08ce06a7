"""Reusable, table-agnostic DataFrame transformations for data modelling.

Temporary columns are prefixed with an underscore, so input columns should not use that prefix.
"""
