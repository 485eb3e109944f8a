"""Readers of the input tables, listing pages and landed workbook files."""
