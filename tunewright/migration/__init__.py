"""Migrate playlists from the old model (ranked videos) to the new model (links to sources)."""
