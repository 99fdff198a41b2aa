"""Spark jobs that curate a music catalog and migrate its playlists from videos to sources."""

__version__ = "0.1.0"
