"""Readers for the raw inputs: landed tables, saved rate replies and dropped CSV files."""
