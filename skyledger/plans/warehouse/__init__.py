"""Processed table maintenance: partitions, compaction, summaries, retention and statistics."""
