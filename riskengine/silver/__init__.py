"""Silver layer: feed data that has been cleaned, typed and deduplicated by key."""
