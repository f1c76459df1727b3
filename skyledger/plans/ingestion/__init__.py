"""Ingestion jobs that turn collector configs and events into provider calls and raw documents."""
