"""Maintenance jobs that repair the source and link tables after migrations and long-term use."""
