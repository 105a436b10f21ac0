"""Readers that load tables, spreadsheets and JSON files into DataFrames with fixed schemas."""
