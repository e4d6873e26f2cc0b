"""Whole jobs (load, build, refresh) and per-query entry points over a folder of tables."""
