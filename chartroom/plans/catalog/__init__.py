"""Music catalog ingestion from API responses into the artist, album, track and audio tables."""
