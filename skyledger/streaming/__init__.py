"""Structured Streaming jobs.

Each job stores its table and checkpoint under one location. ``run`` accepts streaming DataFrames
from any source, processes the available data and stops; the next ``run`` resumes from the
checkpoint.
"""
