"""Reports on the processed table."""
