"""Column expressions for cells, quarters, URLs, markup, delimited text and JSON."""
