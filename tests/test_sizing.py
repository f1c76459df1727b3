"""Check that task sizes stay bounded regardless of table size or key skew."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from skyledger.operators import sizing
from skyledger.operators.series import readings, readings_by_block
from skyledger.plans.audits.suspects import frozen_stretches
from skyledger.plans.reports.series import spells_of_rain
from skyledger.plans.warehouse import compaction
from skyledger.sources import tables
from tests.builders import list_data_files, observation, table
from tests.compare import assert_tables_equal, values


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 6)
    monkeypatch.setattr(sizing, "CROWDED_ROWS", 20)


@pytest.mark.parametrize("find", [frozen_stretches, spells_of_rain])
def test_run_detection_scales_partitions_with_row_count(spark, capsys, find):
    num_cities = spark.sparkContext.defaultParallelism + 9
    rows = [
        observation(f"c{n // 6}", n % 6, precipitation_mm=1.0)
        for n in range(6 * num_cities)
    ]
    runs_df = find(table(spark, "observations", rows))
    runs_df.explain()
    plan = capsys.readouterr().out
    shuffles = re.findall(r"Exchange hashpartitioning\(\S+, (\w+)#\w+, (\d+)", plan)
    assert shuffles == [("lane", "8"), ("block", str(num_cities))]
    assert values(runs_df, "readings") == [6] * num_cities


def test_only_skewed_groups_are_reduced_early(spark):
    df = spark.range(40).select(expr("if(id < 30, NULL, id % 2) AS key"))
    reduced_df, total_rows = sizing.reduce_skewed_groups(
        df, ["key"], lambda skewed_df: skewed_df.distinct()
    )
    assert total_rows == 40
    assert dict(reduced_df.groupBy("key").count().collect()) == {None: 1, 0: 5, 1: 5}


def test_readings_by_block_matches_readings_for_skewed_block(spark):
    rows = [observation(hours=n % 2, temperature_c=n / 7) for n in range(50)]
    observations_df = table(spark, "observations", [*rows, *[observation("calm")] * 2])
    by_block_df = readings_by_block(observations_df, "temperature_c").drop("block")
    assert_tables_equal(by_block_df, readings(observations_df, "temperature_c"))


def test_compaction_shuffles_rows_once(spark, folder, capsys, monkeypatch):
    num_days = spark.sparkContext.defaultParallelism + 9
    original_writer = tables._clustered_writer
    rebalance_flags = []

    def writer_spy(df, partition_by, sort_by, rebalance=True):
        if partition_by:
            df.explain()
            rebalance_flags.append(rebalance)
        return original_writer(df, partition_by, sort_by, rebalance)

    monkeypatch.setattr(tables, "_clustered_writer", writer_spy)
    rows = [observation(f"c{n % 3}", 24 * (n // 6)) for n in range(6 * num_days)]
    compacted_df = compaction.compact(table(spark, "observations", rows), folder)
    shuffles = re.findall(
        r"Exchange (\w+)partitioning\(.*, (\d+)\), ", capsys.readouterr().out
    )
    assert (shuffles, rebalance_flags) == ([("range", str(num_days))], [False])
    assert values(compacted_df, "copies") == [2] * 3 * num_days
    assert len(list_data_files(f"{folder}/processed")) == num_days


def test_compaction_splits_large_partition_but_not_one_with_hot_slot(spark, folder):
    large_date_rows = [observation(f"c{n // 2}") for n in range(18)]
    hot_slot_rows = [observation("hot", 24, temperature_c=float(n)) for n in range(50)]
    observations_df = table(
        spark,
        "observations",
        [*large_date_rows, *hot_slot_rows, observation("calm", 24)],
    )
    compacted_df = compaction.compact(observations_df, folder)
    assert values(compacted_df, "copies") == [1, *[2] * 9, 50]
    assert values(compacted_df.filter("city_id = 'hot'"), "temperature_c") == [49.0]
    file_counts = Counter(
        name.partition("/")[0] for name in list_data_files(f"{folder}/processed")
    )
    assert file_counts == {"source_date=2024-05-01": 3, "source_date=2024-05-02": 1}
