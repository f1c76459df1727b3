"""Tests for balanced label propagation: even shard sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.sharding import (
    ShardingConfig,
    assign_shards,
    links_by_equal_value,
    stored_size,
)
from tests.compare import to_records
from tests.llm.corpus import index_by_id, make_df, generate_text, read

LINKS_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})


def run_sharding(spark, rows, num_shards: int):
    docs_df = make_df(spark, rows)
    links_df = links_by_equal_value(docs_df, "text")
    return assign_shards(
        docs_df, links_df, stored_size("text"), ShardingConfig(num_shards)
    )


def get_shard_loads(
    rows, size_fn=lambda row: len((row.text or "").encode()) + 1
) -> list[int]:
    """Assert that slots are contiguous from zero and return the sorted loads of non-empty shards."""
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += size_fn(row)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir):
    rows_by_id = index_by_id(queries.balanced_shards(spark, sample_dir))
    docs = read(sample_dir)
    loads = get_shard_loads(rows_by_id.values(), lambda row: row.size)
    assert (
        len(rows_by_id) == len(docs)
        and len(loads) == 16
        and loads[-1] < 1.04 * loads[0]
    )
    for doc in docs:
        text_bytes, row = doc["text"].encode(), rows_by_id[doc["doc_id"]]
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
        )
    text_shard_pairs = {(doc["text"], rows_by_id[doc["doc_id"]].shard) for doc in docs}
    assert len(text_shard_pairs) == len({doc["text"] for doc in docs})


def test_communities_are_colocated_when_shards_are_at_capacity(spark):
    rng = random.Random(0)
    links = [(n, n - n % 20 + rng.randrange(20)) for n in range(1200) for _ in range(5)]
    links += [(rng.randrange(1200), rng.randrange(1200)) for _ in range(100)]
    docs_df = make_df(spark, [(n, "x" * rng.randrange(80, 120)) for n in range(1200)])
    dangling_links = [(1, None), (None, None), (2, 5000)]
    config = ShardingConfig(shards=4, tolerance=0.05)
    links_df = make_df(spark, links + dangling_links, LINKS_SCHEMA)
    rows_by_id = index_by_id(
        assign_shards(docs_df, links_df, stored_size("text"), config)
    )
    loads = get_shard_loads(rows_by_id.values())
    assert len(rows_by_id) == 1200 and loads[-1] <= 1.05 * sum(loads) / 4
    # Random shard assignment would cut 75% of the links.
    assert sum(
        rows_by_id[src].shard != rows_by_id[dst].shard for src, dst in links
    ) < 0.15 * len(links)


def test_group_exceeding_shard_capacity_is_split(spark):
    rows = [
        (n, generate_text(n, 10) if n % 3 else generate_text(-1, 10))
        for n in range(1800)
    ]
    sharded_rows = run_sharding(spark, rows, 8).collect()
    loads = get_shard_loads(sharded_rows)
    assert len(sharded_rows) == 1800 and loads[-1] <= 1.011 * sum(loads) / 8
    assert (
        max(Counter(row.shard for row in sharded_rows if row.doc_id % 3 == 0).values())
        > 200
    )


def test_null_ids_do_not_skew_shards(spark):
    rows = [(n if n % 3 else None, generate_text(n, 10)) for n in range(1800)]
    sharded_rows = run_sharding(spark, rows, 8).collect()
    loads = get_shard_loads(sharded_rows)
    assert len(sharded_rows) == 1800 and loads[-1] <= 1.011 * sum(loads) / 8
    assert len({row.shard for row in sharded_rows if row.doc_id is None}) == 8


def test_edge_case_rows_get_deterministic_slots(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "c"),
    ]
    rows += [(None, None), *((n, f"tie {n}") for n in range(10, 40))]
    sharded_df = run_sharding(spark, rows, 3)
    sharded_rows = sharded_df.collect()
    assert (
        len(sharded_rows) == len(rows) and get_shard_loads(sharded_rows)[-1] < 2_000_100
    )
    assert len({row.shard for row in sharded_rows if row.doc_id == 4}) == 1
    assert {row.offset for row in sharded_rows} == {
        "theirs"
    } and sharded_df.columns.count("shard") == 1
    assert to_records(run_sharding(spark, rows[::-1], 3)) == to_records(sharded_df)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert run_sharding(spark, [], 4).count() == 0
    with pytest.raises(ValueError, match="shards"):
        ShardingConfig(shards=0)
