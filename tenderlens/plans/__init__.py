"""End-to-end jobs over the input tables, each a function of (spark, folder)."""
