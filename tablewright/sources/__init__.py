"""Inputs: landed files, catalog tables and generated data."""
