"""tidemark: Spark jobs that turn month-per-column spreadsheet releases into a star schema.

The library is a set of DataFrame -> DataFrame functions.  Sources decode
landed files and pages on executors, operators reshape, join and key the
data with built-in Spark expressions, plans compose them into whole jobs,
and streaming holds the incremental jobs over submissions and new files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "presets"]
