"""Data sources and sinks: datasets, tables, buckets, files and web servers."""
