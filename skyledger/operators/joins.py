"""Joins between a large table and a smaller table whose size also grows with the data."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    count,
    expr,
    get,
    getbit,
    inline,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from skyledger.sources.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
MATCHES_PER_SALT = 32

# The prefilter bitmap is capped at this many rows of 64-bit words (32 MB), regardless of key count.
_BITMAP_ROWS = 2**18
_WORDS_PER_BITMAP_ROW = 16


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate so that AQE can split skewed keys when it is joined to its source.

    AQE splits a skewed join only if both sides are plain shuffles. A materialized table meets that
    requirement, whereas an aggregation would sit between the shuffle and the join.
    """
    return materialize(agg_df, "aggregate")


def _materialise_and_check_size(
    df: DataFrame, limit_bytes: int
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    row_bytes = octet_length(to_json(struct(*df.columns)))
    df, metrics = materialize_with_metrics(df, "join-side", bytes=F.sum(row_bytes))
    return df, (metrics["bytes"] or 0) <= limit_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    The lookup table is materialized and measured first, and is broadcast only if it fits within
    ``limit_bytes``. AQE would make the same decision only after shuffling all rows. Above the
    limit, a fixed-size bitmap filter drops most unmatched rows before the shuffle.
    """
    lookup_df, can_broadcast = _materialise_and_check_size(lookup_df, limit_bytes)
    candidates = df if can_broadcast else bitmap_prefilter(df, lookup_df, keys)
    key_aliases = {key: f"{key}_{uuid4().hex[:8]}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    right_df = lookup_df.withColumnsRenamed(key_aliases).hint(
        "broadcast" if can_broadcast else "merge"
    )
    return candidates.join(right_df, condition).drop(*key_aliases.values())


def anti_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return rows whose ``keys`` are not in ``lookup_df``, broadcasting as in ``lookup_join``."""
    lookup_df, can_broadcast = _materialise_and_check_size(
        lookup_df.select(*keys), limit_bytes
    )
    conditions = [df[key].eqNullSafe(lookup_df[key]) for key in keys]
    return df.join(
        lookup_df.hint("broadcast" if can_broadcast else "merge"),
        conditions,
        "left_anti",
    )


def bitmap_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose keys are in ``lookup_df``, plus a few false positives from hash collisions.

    With ``left_anti``, return the remaining rows, which are guaranteed to have no match. ``df`` is
    not shuffled. Each join key must have the same type on both sides.
    """
    key_hash = xxhash64(*keys)
    row_index = pmod(shiftright(key_hash, 32), lit(_BITMAP_ROWS))
    word_index = pmod(shiftright(key_hash, 6), lit(_WORDS_PER_BITMAP_ROW)).cast("int")
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bits = lookup_df.select(
        row_index.alias("line_number"), word_index.alias("word"), bit_index.alias("bit")
    )
    word_exprs = (
        f"bit_or(if(word = {i}, shiftleft(1L, bit), 0L))"
        for i in range(_WORDS_PER_BITMAP_ROW)
    )
    bitmap = bits.groupBy("line_number").agg(
        expr(f"array({', '.join(word_exprs)}) AS line_words")
    )
    is_set = getbit(get(bitmap["line_words"], word_index), bit_index) == 1
    return df.join(
        broadcast(bitmap), (row_index == bitmap["line_number"]) & is_set, how
    )


def salted_join(
    large_df: DataFrame, small_df: DataFrame, key: str, per_salt: int = MATCHES_PER_SALT
) -> DataFrame:
    """Inner join ``large_df`` to ``small_df`` on ``key``, salting keys with high fan-out.

    AQE detects skew from input size, so it misses keys that are skewed only in the join output.
    Here the number of salts per key scales with its row count in ``small_df``. Each row is
    shuffled once per salt, and only then exploded into about ``per_salt`` matches.
    """
    payload = struct(*(name for name in small_df.columns if name != key))
    salt_counts = small_df.groupBy(key).agg(ceil(count("*") / per_salt).alias("salts"))
    salt_buckets = (
        small_df.join(prepare_for_skew_join(salt_counts), key)
        .groupBy(key, pmod(xxhash64(payload), "salts").alias("salt"))
        .agg(collect_list(payload).alias("partners"))
    )
    salted_df = large_df.join(prepare_for_skew_join(salt_buckets), key).repartition(
        key, "salt"
    )
    return salted_df.select(*large_df.columns, inline("partners"))
