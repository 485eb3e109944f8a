"""Incremental jobs: agency submissions and newly landed workbook files read as streams."""
