"""Data sources and sinks: files, formats, tables and the data lake."""
