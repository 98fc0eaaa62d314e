"""DataFrame-to-DataFrame operators over the raw and published tables."""
