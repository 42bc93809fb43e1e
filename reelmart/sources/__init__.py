"""Readers and loaders: typed tables and the tolerant CSV record loader."""
