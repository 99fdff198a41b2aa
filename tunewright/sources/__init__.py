"""I/O for catalog tables, worksheets, text dumps, the live database and job outputs."""
