"""The fetch job: make the planned calls, log the responses, and tell what came of each call."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from skyledger.functions.evaluation import evaluate_once
from skyledger.operators.ranking import latest_per_group
from skyledger.plans.ingestion.calls import plan_calls, plan_invocations
from skyledger.plans.ingestion.events import Schedule
from skyledger.plans.ingestion.responses import failure_reason, is_good
from skyledger.schemas import CALL
from skyledger.sources.provider import LOGGED_RESPONSE, TIMEOUT_SECONDS, Provider
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

FIRST_BATCH_CALLS = 20_000
BATCH_MINUTES = 5.0

_HASH_BUCKETS = 2**30
_MAX_LOGGED_FAILURES = 100


def _select_best_responses(responses: DataFrame) -> DataFrame:
    """Each call's latest good response, or lacking one its latest, with its ``outcome``."""
    unreached = when(col("error") != TimeoutError.__name__, "no_answer")
    outcome = evaluate_once(coalesce(unreached, failure_reason(), lit("ok")))
    judged = responses.withColumn("outcome", outcome).withColumn(
        "ok", col("outcome") == "ok"
    )
    return latest_per_group(judged, CALL, "ok", "received_at", "response_id").drop("ok")


def create_replay_provider(
    responses: DataFrame, timeout: float = TIMEOUT_SECONDS
) -> Provider:
    """A provider that answers from recorded responses, to replay a run without the network.

    A call gets its latest good recording, or else its latest. One that took longer than the
    ``timeout`` is given up on, and a call without any recording gets no answer.
    """
    in_time = col("http_status").isNotNull() & (col("elapsed_ms") <= timeout * 1_000)
    heard = {name: when(in_time, col(name)) for name in ("http_status", "body")}
    heard["error"] = when(~in_time, TimeoutError.__name__)
    recordings = materialize(
        _select_best_responses(responses.withColumns(heard)), "recordings"
    )

    def play_back(calls: DataFrame) -> DataFrame:
        unrecorded = when(col("received_at").isNull(), LookupError.__name__)
        answered = calls.select(CALL).join(recordings, CALL, "left")
        return answered.withColumn("error", coalesce(unrecorded, "error"))

    return play_back


def fetch(
    calls: DataFrame,
    responses_path: str,
    provider: Provider,
    first_wave: int = FIRST_BATCH_CALLS,
    wave_minutes: float = BATCH_MINUTES,
) -> DataFrame:
    """Make the planned calls, add the responses to the log at ``responses_path``, and return it.

    A call that the log already answers well is not made again, so running a backfill again retries
    only its failures. Responses are logged wave by wave, and a stop loses at most one wave. After
    the first, each is sized to take about ``wave_minutes`` at the pace of the one before.
    """
    responses = Table(calls.sparkSession, responses_path, LOGGED_RESPONSE)
    answered = responses.read().filter(is_good()).select(CALL).distinct()
    wanted = calls.drop("job_position", "city_position", "object_key").distinct()
    # Cached rather than written to the shared folder, since the calls carry the API keys.
    due = wanted.join(answered, CALL, "left_anti").persist()
    lot = pmod(xxhash64(*CALL), lit(_HASH_BUCKETS))
    try:
        total, done = due.count(), 0
        lots = _HASH_BUCKETS * first_wave // max(total, 1)
        while total and done < _HASH_BUCKETS:
            started, end = time.monotonic(), min(done + max(lots, 1), _HASH_BUCKETS)
            responses.append(provider(due.filter(lot.between(done, end - 1))))
            log.info("logged about %d of %d calls", total * end // _HASH_BUCKETS, total)
            lots, done = (
                int((end - done) * 60 * wave_minutes / (time.monotonic() - started)),
                end,
            )
    finally:
        due.unpersist()
    return responses.read()


def get_failed_calls(outcomes: DataFrame) -> DataFrame:
    """Each failed city-hour of ``run_fetch`` once, with its status and the provider's message."""
    message = coalesce("error", when(col("outcome") == "http_error", col("body")))
    failed = outcomes.filter("outcome != 'ok'")
    return failed.select(
        *CALL, "outcome", "http_status", message.alias("message")
    ).distinct()


def run_fetch(
    configs: DataFrame,
    requests: DataFrame,
    provider: Provider,
    responses_path: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Fetch for all accepted requests; return every planned call with its answer from the log.

    ``outcome`` is ``ok``, ``timeout``, ``http_error``, ``bad_json`` or ``no_answer``. The first
    failures are also named in warnings; ``failed_calls`` lists them all.
    """
    calls = plan_calls(plan_invocations(requests, configs, schedule))
    planned = materialize(calls.drop("key"), "planned-calls")
    logged = fetch(calls, responses_path, provider)
    answers = _select_best_responses(
        logged.join(planned.select(CALL).distinct(), CALL, "left_semi")
    )
    answers = materialize(answers, "answers")
    for failure in get_failed_calls(answers).sort(*CALL).take(_MAX_LOGGED_FAILURES):
        log.warning(
            "request %d failed for %s on %s at hour %d: %s, status %s: %.300s", *failure
        )
    told = [
        "outcome",
        "received_at",
        "elapsed_ms",
        "http_status",
        "body",
        "error",
        "response_id",
    ]
    return planned.join(answers, CALL).select(*planned.columns, *told)
