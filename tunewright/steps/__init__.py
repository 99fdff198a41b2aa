"""Individual steps of the curation and migration jobs, each runnable standalone on full tables.

Use these to debug unexpected job output by inspecting the result of a single filter, join or
expression. They are built from the same functions as the jobs.
"""
