"""Transform landed documents into rows of the processed table."""
