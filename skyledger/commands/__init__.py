"""Registry of CLI commands. Each command's keyword-only parameters become its options."""

from skyledger.commands import ingestion, reading, streams, transform, upkeep

COMMANDS = (
    ingestion.collect,
    ingestion.fetch,
    ingestion.ingest,
    ingestion.find_holes,
    ingestion.backfill,
    transform.transform,
    transform.catch_up,
    transform.rebuild,
    transform.correct,
    transform.refresh,
    upkeep.register,
    upkeep.summarize,
    upkeep.widen,
    upkeep.screen,
    upkeep.screen_raw,
    upkeep.compact,
    upkeep.archive,
    upkeep.expire,
    upkeep.migrate,
    upkeep.pack,
    streams.stream_transform,
    streams.stream_trends,
    streams.stream_conditions,
    streams.stream_health,
    streams.stream_outages,
    streams.stream_completion,
    reading.report,
    reading.collector_reports,
    reading.sql,
    reading.city_sql,
    reading.query,
)
