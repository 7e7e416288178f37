"""DataFrame transformations for tracks, encounters and sea areas."""
