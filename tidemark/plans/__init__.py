"""Whole jobs composed from sources and operators, each a function of (spark, data_dir)."""
