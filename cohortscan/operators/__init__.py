"""Reusable DataFrame transformations. Inputs are passed as arguments, with no hard-coded table names."""
