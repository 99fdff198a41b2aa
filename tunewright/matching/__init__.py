"""Entity resolution for releases, recordings, playlists and artists."""
