"""DataFrame -> DataFrame operators: sheet reshaping, merging, the star schema, checks and analytics."""
