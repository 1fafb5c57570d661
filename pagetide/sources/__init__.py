"""Readers and writers for input tables, raw files and tables maintained by the jobs."""
