"""Named jobs: each takes (spark, tables_dir) and returns its result DataFrame."""
