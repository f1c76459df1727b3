"""Tests for the query plan properties required to run at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from skyledger.operators.documents import current_documents
from skyledger.operators.joins import lookup_join
from skyledger.plans.audits import queries as audits
from skyledger.plans.audits.reconciliation import reconcile
from skyledger.plans.audits.suspects import find_spatial_outliers
from skyledger.plans.places import directory
from skyledger.plans.places import queries as places
from skyledger.plans.reports import queries as reports
from skyledger.plans.reports.recent import build_hourly_report
from skyledger.plans.transform import discovery, job
from skyledger.plans.transform import queries as transform
from skyledger.plans.warehouse.partitions import filter_to_domain
from skyledger.plans.warehouse.widening import WideTable
from skyledger.session import configured
from skyledger.sources.datasets import load
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.raw_source import UnpartitionedRawSource
from skyledger.sources.raw_store import land
from skyledger.sources.tables import PARTITION_BY_SLOT, Table, open_processed_table
from tests.builders import (
    list_data_files,
    make_document,
    write_document,
    make_object_key,
    observation,
    make_put,
    table,
)
from tests.compare import values


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles(plan):
    def get_shuffle_row_counts(df: DataFrame) -> list[float]:
        df.collect()
        counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan(df))
        return [float(count) for count in counts]

    return get_shuffle_row_counts


@pytest.fixture
def tiny_tasks(spark):
    """Lower the size thresholds so that a few thousand rows count as a skewed partition."""
    overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def hot_slot(spark) -> DataFrame:
    rows = [observation(temperature_c=n / 7) for n in range(4_000)]
    return table(spark, "observations", [*rows, observation(hours=34)]).repartition(4)


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_report_prunes_unused_columns(spark, small_dir, plan):
    scanned_columns = get_scanned_columns(
        plan(reports.temperature_trends(spark, small_dir))
    )
    assert scanned_columns == {
        "city_name",
        "source_date",
        "observation_time",
        "temperature_c",
    }


def test_report_aggregates_before_ranking_dates(spark, small_dir, plan):
    stages = plan(reports.precip_visibility(spark, small_dir), "simple").split(
        "Exchange"
    )
    assert "partial_sum" in stages[-1] and "Window" not in stages[-1]


def test_slots_are_deduplicated_before_shuffle(spark, small_dir, plan):
    current_df = current_documents(load(spark, small_dir, "landing_objects"))
    assert "WindowGroupLimit" in plan(current_df, "simple").split("Exchange")[-1]


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, folder, tiny_tasks, hot_slot
):
    open_processed_table(spark, folder).append(hot_slot)
    file_counts = Counter(name.partition("/")[0] for name in list_data_files(folder))
    assert (
        file_counts["source_date=2024-05-01"]
        > file_counts["source_date=2024-05-02"]
        == 1
    )


def test_reconciliation_uses_skew_join_for_hot_slot(spark, plan, tiny_tasks, hot_slot):
    reconciled_df = reconcile(table(spark, "landing_objects", [make_put()]), hot_slot)
    assert [row.table_rows for row in reconciled_df.collect()] == [4_000]
    assert "skew=true" in plan(reconciled_df)


def test_reconciliation_shuffles_only_rows_of_landed_slots(spark, tiny_tasks, shuffles):
    observations_df = table(
        spark, "observations", [observation(f"c{n // 2}") for n in range(2_000)]
    )
    reconciled_df = reconcile(
        table(spark, "landing_objects", [make_put(make_object_key("c7"))]),
        observations_df,
    )
    assert max(shuffles(reconciled_df)) == 2
    assert values(reconciled_df, "city_id", "table_rows") == [("c7", 2)]


def test_backfill_shuffles_only_rows_that_may_match_a_document(
    spark, folder, tiny_tasks, shuffles, monkeypatch
):
    rows = [observation(f"c{n}") for n in range(2_000)] + [
        observation("c0"),
        observation(None),
    ]
    wide_table = WideTable(spark, folder)
    commit_calls = []
    original_commit = Table.commit
    wide_table.copy(table(spark, "observations", rows))

    def commit_spy(self, step, new_rows, **options):
        commit_calls.append((max(shuffles(new_rows)), options))
        original_commit(self, step, new_rows, **options)

    monkeypatch.setattr(Table, "commit", commit_spy)
    assert (
        wide_table.backfill(
            table(
                spark,
                "landing_objects",
                [make_put(make_object_key("c0")), make_put(make_object_key("c1"))],
            )
        )
        == 3
    )
    assert commit_calls == [(3, {"rebalance": False})]
    assert Counter(values(wide_table.read(), "backfilled")) == {True: 3, False: 1_999}


def test_discovery_reads_only_key_columns(spark, small_dir, plan):
    scanned_columns = get_scanned_columns(
        plan(transform.pending_by_date(spark, small_dir))
    )
    assert scanned_columns == {"object_key", "source_date", "city_id", "hour"}


def test_discovery_does_not_open_raw_files(spark, folder, plan):
    write_document(folder, make_object_key(), make_document())
    puts_df = current_documents(RawFolder(spark, folder).puts_on(["2024-05-01"]))
    assert "EvalPython" in plan(puts_df) and "EvalPython" not in plan(
        puts_df.drop("body")
    )


def test_transform_reads_only_pending_bodies_for_selected_dates(
    spark, folder, plan, monkeypatch
):
    puts = [
        make_put(),
        make_put(make_object_key("new")),
        make_put(make_object_key(date="2024-04-01")),
    ]
    land(table(spark, "landing_objects", puts), f"{folder}/raw")
    write_document(
        f"{folder}/raw", "dt=2020-01-01/part-0.parquet", "fails the job if it is read"
    )
    history_df = table(spark, "observations", [observation()])
    plans = []
    original_parsed = job.parsed

    def parsed_spy(documents_df):
        plans.append(plan(documents_df, "simple"))
        return original_parsed(documents_df)

    monkeypatch.setattr(job, "parsed", parsed_spy)
    assert (
        job.run_transform(spark, f"{folder}/raw", folder, 1, history=history_df).written
        == 1
    )
    assert re.search(r"PartitionFilters: \[.*dt#\d+ = 2024-05-01", plans[0])
    assert "Exchange hashpartitioning" not in plans[0]


def test_hourly_report_prunes_unneeded_date_partitions(spark, folder, plan):
    rows = [observation(hours=24 * day) for day in range(5)] + [
        observation("retired", -24 * 30)
    ]
    processed_table = open_processed_table(spark, folder)
    processed_table.append(table(spark, "observations", rows))
    report_df = build_hourly_report(processed_table.read(), days=2)
    (filters,) = re.findall(r"PartitionFilters: .*", plan(report_df))
    assert sorted(re.findall(r"2024-(\d+-\d+)", filters)) == ["04-01", "05-04", "05-05"]
    assert values(report_df, "city_name", "readings_count") == [
        ("Alby", 2),
        ("Retired", 1),
    ]


def test_location_shared_by_many_cities_uses_skew_join(spark, plan, tiny_tasks):
    def make_city(n: int) -> dict:
        location = {"latitude": n % 80.0, "longitude": n / 80} if n % 3 else {}
        return (
            observation(f"c{n}", temperature_c=n % 50.0, latitude=-5.0, longitude=5.0)
            | location
        )

    cities_df = table(
        spark, "observations", [make_city(n) for n in range(9_000)]
    ).repartition(4)
    # AQE splits a skewed partition by map task, so multiple map tasks are required.
    overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    with configured(spark, overrides):
        edges_df = directory._build_alias_edges(cities_df, ["latitude", "longitude"])
        for joined_df in (
            edges_df,
            directory.find_alias_groups(cities_df),
            find_spatial_outliers(cities_df),
        ):
            assert joined_df.collect() and "skew=true" in plan(joined_df)


def test_discovery_prunes_other_date_partitions(spark, folder):
    processed_table = open_processed_table(spark, folder)
    processed_table.append(table(spark, "observations", [observation()]))
    write_document(
        folder, "source_date=2020-01-01/part-0.parquet", "fails the job if it is read"
    )
    puts_df = table(
        spark, "landing_objects", [make_put(), make_put(make_object_key("new"))]
    )
    assert (
        discovery.count_backlog_by_date(puts_df, processed_table.read())
        .first()
        .pending_slots
        == 1
    )


def test_date_filter_is_pushed_down_to_raw_scan(spark, small_dir, plan):
    puts_df = UnpartitionedRawSource(load(spark, small_dir, "landing_objects")).puts_on(
        ["2024-05-01"]
    )
    assert "StringStartsWith(object_key,historical/dt=2024-05-01/)" in plan(puts_df)


def test_domain_filter_prunes_all_three_partition_levels(spark, folder, plan):
    processed_table = open_processed_table(spark, folder, PARTITION_BY_SLOT)
    processed_table.append(table(spark, "observations", [observation()]))
    (filters,) = re.findall(
        r"PartitionFilters: .*",
        plan(filter_to_domain(processed_table.read(), ["alby"])),
    )
    assert all(
        predicate in filters for predicate in (">= 2024-01-01", "= alby", "<= 23")
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_limit(spark, plan, limit, join):
    assert f"{join} Inner" in plan(
        lookup_join(spark.range(1_000), spark.range(100), ["id"], limit)
    )


@pytest.mark.parametrize(
    "query",
    [
        transform.nested_flatten,
        transform.pending_slots,
        reports.peak_hour,
        reports.rolling_day,
        audits.neighbor_check,
        audits.coverage_gaps,
        places.nearest_cities,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan, query
):
    physical_plan = plan(query(spark, small_dir))
    assert not re.search(
        "EvalPython|InArrow|Cartesian|NestedLoop|SinglePartition", physical_plan
    )
