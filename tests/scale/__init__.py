"""Test what the jobs shuffle, and that their skew-handling paths return the same rows."""
