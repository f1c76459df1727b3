"""Tests for table registration, migration, compaction and retention."""

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.plans.warehouse import (
    compaction,
    lifecycle,
    migration,
    partitions,
    queries,
)
from skyledger.plans.warehouse.statistics import profile_columns
from skyledger.plans.warehouse.summary import DailySummary
from skyledger.plans.warehouse.widening import WideTable
from skyledger.sources.catalog import TableMismatchError
from skyledger.sources.raw_store import read_puts
from skyledger.sources.tables import (
    PARTITION_BY_DATE,
    PARTITION_BY_SLOT,
    Table,
    open_processed_table,
)
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    list_data_files,
    make_document,
    make_object_key,
    observation,
    make_put,
    stopped_at,
    table,
)
from tests.compare import assert_tables_equal, values


class TestRegistration:
    @pytest.fixture
    def name(self, spark):
        database = f"weather_{uuid4().hex}"
        yield f"{database}.processed"
        spark.sql(f"DROP DATABASE {database} CASCADE")

    @pytest.mark.parametrize("layout", [PARTITION_BY_DATE, PARTITION_BY_SLOT])
    def test_discovers_new_partitions(self, spark, folder, name, layout):
        processed_table = open_processed_table(spark, f"{folder}/it's here", layout)
        initial_rows = [observation("001"), observation("val_d'or")]
        new_rows = [
            observation(None, source_date="2024-5-7"),
            observation(hour=None, source_date=""),
        ]
        processed_table.append(table(spark, "observations", initial_rows))
        catalog_table = partitions.register_table(
            spark, name, processed_table.path, layout
        )
        processed_table.append(table(spark, "observations", new_rows))
        with pytest.raises(
            TableMismatchError, match="source_date=2024-5-7.* is only in the folder"
        ):
            catalog_table.verify()
        partitions.register_table(spark, name, processed_table.path, layout).discover()
        assert_tables_equal(
            catalog_table.read(), table(spark, "observations", initial_rows + new_rows)
        )

    def test_registers_table_before_first_load(self, spark, folder, name):
        assert partitions.register_table(spark, name, folder).read().isEmpty()

    def test_verify_detects_missing_partitions_and_type_mismatches(
        self, spark, tmp_path, name
    ):
        processed_table = open_processed_table(spark, f"{tmp_path}/t")
        processed_table.append(
            table(spark, "observations", [observation(), observation(hours=34)])
        )
        catalog_table = partitions.register_table(spark, name, processed_table.path)
        Path(processed_table.path).rename(tmp_path / "elsewhere")
        _write_legacy(
            f"{processed_table.path}/source_date=2024-05-01",
            [observation()],
            humidity=pa.int64(),
        )
        error_pattern = (
            "humidity is bigint in the files.*2024-05-02 is only in the catalog"
        )
        with pytest.raises(TableMismatchError, match=error_pattern):
            catalog_table.verify()


def _write_legacy(folder: str, rows: list[dict], **types: pa.DataType) -> None:
    """Write a Parquet file with column type overrides, omitting the path's partition columns."""
    arrow_table = make_arrow_table("observations", rows)
    columns = {
        n: arrow_table[n] for n in arrow_table.column_names if f"/{n}=" not in folder
    }
    columns |= {
        name: arrow_table[name].cast(data_type) for name, data_type in types.items()
    }
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{uuid4().hex}.parquet")


class TestMigration:
    def test_preserves_values_across_partitions_with_schema_drift(self, spark, folder):
        type_overrides = [{}, {"humidity": pa.int64()}, {"temperature_c": pa.int64()}]
        rows = [
            observation("007", hour, humidity=hour or None)
            for hour in range(len(type_overrides))
        ]
        for row, types in zip(rows, type_overrides):
            partition_path = f"source_date=2024-05-01/city_id=007/hour={row['hour']}"
            _write_legacy(f"{folder}/old/{partition_path}", [row, row], **types)
        migrated_df = migration.migrate(
            spark, f"{folder}/old", f"{folder}/new", files_per_pass=2
        )
        assert_tables_equal(migrated_df, table(spark, "observations", rows * 2))
        with pytest.raises(migration.MigrationError, match="already holds rows"):
            migration.migrate(spark, f"{folder}/old", f"{folder}/new")

    def test_raises_on_lossy_cast(self, spark, tmp_path):
        (tmp_path / "old").mkdir()
        fractional_table = pa.table({"source_date": ["2024-05-01"], "humidity": [40.5]})
        pq.write_table(fractional_table, tmp_path / "old/part.parquet")
        with pytest.raises(Exception, match="a value of humidity does not fit int"):
            migration.migrate(spark, f"{tmp_path}/old", f"{tmp_path}/new")


def test_partition_domain_requires_at_least_one_city(spark):
    out_of_domain_rows = [
        observation(source_date=date)
        for date in ("2023-12-31", "2024-5-1", "2999-01-01")
    ]
    observations_df = table(
        spark,
        "observations",
        [observation(), observation("other"), *out_of_domain_rows],
    )
    assert values(
        partitions.filter_to_domain(observations_df, ["alby", "alby"]), "source_date"
    ) == ["2024-05-01"]
    for empty_cities in ([], observations_df.filter("false")):
        with pytest.raises(ValueError, match="at least one city"):
            partitions.filter_to_domain(observations_df, empty_cities)


def test_compaction_accounts_for_all_rows_and_preserves_source_table(spark, folder):
    rows = [
        *[observation()] * 3,
        observation(hour=24),
        observation(None),
        observation(hour=None),
    ]
    source_table = open_processed_table(spark, f"{folder}/processed")
    source_table.append(table(spark, "observations", rows))
    with stopped_at(compaction, "write_table", call=2):
        compaction.compact(source_table.read(), f"{folder}/new")
    with pytest.raises(ValueError, match="choose another folder"):
        compaction.compact(source_table.read(), folder)
    assert values(
        compaction.compact(source_table.read(), f"{folder}/new"), "copies"
    ) == [1, 3]
    assert spark.read.parquet(f"{folder}/new/set_aside").count() == 2
    assert source_table.read().count() == len(rows)


def test_parquet_savings_use_actual_byte_sizes(spark, folder):
    puts = [make_put(make_object_key(f"c{n}"), make_document(n)) for n in range(500)]
    savings = compaction.measure_parquet_savings(
        table(spark, "landing_objects", puts), folder
    ).first()
    (file,) = list_data_files(folder)
    assert (savings.documents, savings.json_bytes) == (
        500,
        sum(len(p["body"]) for p in puts),
    )
    assert savings.parquet_bytes == Path(folder, file).stat().st_size


def test_parquet_saves_over_half_of_storage_for_highest_volume_date(spark, sample_dir):
    *_, (_, savings_ratio) = values(
        queries.storage_savings(spark, sample_dir), "documents", "saving"
    )
    assert savings_ratio > 0.5


def test_split_tiers_uses_90_day_cutoff_and_is_idempotent(spark, folder):
    times = [
        timestamp_at(),
        timestamp_at(days=-90),
        timestamp_at(days=-90, microseconds=-1),
    ]
    observations_df = table(
        spark, "observations", [observation(processing_time=time) for time in times] * 2
    )
    for _ in range(2):
        tiers_df = lifecycle.split_tiers(observations_df, folder)
    assert_tables_equal(tiers_df.drop("tier"), observations_df)
    archive_df = open_processed_table(spark, f"{folder}/tiers/tier=archive").read()
    assert values(archive_df, "processing_time") == times[-1:] * 2


def test_key_expiration_is_based_on_latest_put(spark, folder):
    past_retention = {"last_modified": timestamp_at(days=-30, seconds=-1)}
    expiring_puts = [
        make_put(object_key, **past_retention)
        for object_key in (
            make_object_key("alby"),
            make_object_key("alby", hour="11"),
            "stray",
        )
    ]
    retained_puts = [
        make_put(make_object_key("a"), **past_retention),
        make_put(make_object_key("a")),
        make_put(make_object_key("b"), last_modified=timestamp_at(days=-30)),
    ]
    expired_df = lifecycle.expire_raw(
        table(spark, "landing_objects", expiring_puts + retained_puts),
        table(spark, "observations", [observation("alby")]),
        folder,
    )
    assert values(expired_df, "object_key", "unprocessed") == [
        (make_object_key("alby"), False),
        (make_object_key("alby", hour="11"), True),
        ("stray", False),
    ]
    remaining_df = read_puts(spark, f"{folder}/remaining")
    assert values(remaining_df, "put_id") == [row["put_id"] for row in retained_puts]


def test_summary_resumes_after_interruption_and_includes_late_rows(spark, folder):
    rows = [
        observation(temperature_c=n, processing_time=timestamp_at(days=n * 30))
        for n in (1, 2, 6)
    ]
    observations_df = table(spark, "observations", rows)
    summary = DailySummary(spark, f"{folder}/daily")
    with stopped_at(Table, "replace_partitions", call=2):
        summary.catch_up(observations_df, 3)
    for _ in range(2):
        summary.catch_up(observations_df, 3)
    assert values(summary.read(), "readings_count", "avg_temp") == [(3, 3.0)]
    assert len(summary.table.journal.done_steps()) == 3


def test_profile_of_empty_table_includes_all_columns(spark):
    profile_df = profile_columns(table(spark, "observations", []))
    assert (
        values(profile_df, "row_count", "distinct_count", "max_length")
        == [(0, 0, None)] * 22
    )


def test_widening_backfills_available_values_and_is_idempotent(spark, folder):
    rows = [
        observation(),
        observation("moved", timestamp_epoch=1),
        observation("expired", 34),
    ]
    body = make_document(
        air_quality={"pm2_5": 3, "o3": "high"}, condition={"text": "Fog", "code": 1.5}
    )
    puts = [
        make_put(make_object_key(city), body) for city in ("alby", "moved", "pending")
    ]
    wide_table = WideTable(spark, folder)
    files_per_run = []
    for raw_puts, expected_count in ((puts, 1), (puts, 0), ([], 0)):
        wide_table.copy(table(spark, "observations", rows))
        assert (
            wide_table.backfill(table(spark, "landing_objects", raw_puts))
            == expected_count
        )
        files_per_run.append(list_data_files(folder))
    assert files_per_run[0] == files_per_run[1] == files_per_run[2]
    assert values(
        wide_table.read(), "city_id", "backfilled", "pm2_5", "o3", "condition_text"
    ) == [
        ("alby", True, 3.0, None, "Fog"),
        ("expired", False, None, None, None),
        ("moved", False, None, None, None),
    ]


def test_widening_never_overwrites_another_table(spark, folder):
    processed_table = open_processed_table(spark, folder)
    processed_table.append(table(spark, "observations", [observation()]))
    with pytest.raises(ValueError, match="holds another table"):
        WideTable(spark, folder).copy(processed_table.read())
