"""Tests for table crash recovery, the shared scratch directory, and both raw store formats."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from skyledger.schemas import BIGINT, STRING, struct_of
from skyledger.sources import raw_folder, scratch
from skyledger.sources.datasets import load
from skyledger.sources.journal import Journal
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.raw_store import is_json_folder, land, read_puts
from skyledger.sources.tables import (
    PARTITION_BY_DATE,
    PARTITION_BY_SLOT,
    Table,
    open_processed_table,
    write_table,
)
from tests.builders import (
    timestamp_at,
    list_data_files,
    append_parquet_file,
    make_object_key,
    observation,
    make_put,
    stopped_at,
    table,
)
from tests.compare import assert_tables_equal, to_records, values


@pytest.mark.parametrize("layout", [PARTITION_BY_DATE, PARTITION_BY_SLOT])
def test_partition_values_round_trip(spark, folder, layout):
    rows = [
        observation(city)
        for city in ["007", "val_d'or", "x+y%20z", "são brás", "a:b", None]
    ]
    rows += [observation(source_date=date) for date in ["2024-5-1", "", "a/b=c"]]
    input_df = table(spark, "observations", [*rows, observation(hour=None)])
    processed_table = open_processed_table(spark, f"{folder}/t", layout)
    processed_table.append(input_df)
    assert_tables_equal(processed_table.read(), input_df)


@pytest.mark.parametrize(
    "layouts",
    [(PARTITION_BY_DATE, PARTITION_BY_SLOT), (PARTITION_BY_SLOT, PARTITION_BY_DATE)],
)
def test_append_preserves_existing_partition_layout(spark, folder, layouts):
    for layout in layouts:
        open_processed_table(spark, folder, layout).append(
            table(spark, "observations", [observation()])
        )
    assert [name.count("=") for name in list_data_files(folder)] == [
        len(layouts[0])
    ] * 2


def test_append_writes_one_sorted_snappy_file_per_date(spark, folder):
    rows = [observation(f"c{n % 7}", n % 48) for n in range(200)]
    open_processed_table(spark, folder).append(
        table(spark, "observations", rows).repartition(5)
    )
    files = [pq.ParquetFile(f"{folder}/{name}") for name in list_data_files(folder)]
    assert len(files) == 2
    for file in files:
        cities = file.read()["city_id"].to_pylist()
        assert cities == sorted(cities)
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_append_does_not_commit_temporary_files_from_killed_write(spark, folder):
    stale_task_dir = (
        f"{folder}/_temporary/0/task_1_0001_m_000000/source_date=2024-05-01"
    )
    append_parquet_file(stale_task_dir, "observations", [observation()])
    processed_table = open_processed_table(spark, folder)
    processed_table.append(table(spark, "observations", [observation()]))
    assert processed_table.read().count() == 1


class TestMerge:
    @pytest.fixture
    def counters(self, spark, folder) -> Table:
        counters = Table(
            spark, f"{folder}/t", struct_of(n=BIGINT, part=STRING), ["part"]
        )
        self.add(counters, "first", a=1, b=1)
        return counters

    @staticmethod
    def add(counters: Table, step: str, **amounts: int) -> None:
        values_sql = ", ".join(
            f"({amount}L, '{part}')" for part, amount in amounts.items()
        )
        updates_df = counters.spark.sql(f"VALUES {values_sql} AS (n, part)")
        counters.merge(
            step, updates_df, lambda df: df.groupBy("part").agg(expr("sum(n) AS n"))
        )

    def test_step_is_idempotent_and_rewrites_only_affected_partitions(self, counters):
        files_before = list_data_files(counters.path)
        self.add(counters, "second", a=10)
        self.add(counters, "second", a=10)
        assert values(counters.read(), "part", "n") == [("a", 11), ("b", 1)]
        assert [name[:6] for name in files_before & list_data_files(counters.path)] == [
            "part=b"
        ]

    @pytest.mark.parametrize(
        "stop", [(Journal, "begin"), (Table, "replace_partitions"), (Journal, "finish")]
    )
    def test_interrupted_step_is_atomic_and_retryable(self, counters, stop):
        with stopped_at(*stop):
            self.add(counters, "second", a=10, b=10)
        assert values(counters.read(), "n") in ([1, 1], [11, 11])
        self.add(counters, "second", a=10, b=10)
        assert values(counters.read(), "n") == [11, 11]

    def test_interrupted_partition_swap_loses_no_data(self, counters):
        with stopped_at(Table, "replace_partitions"):
            self.add(counters, "second", a=10)
        for file in Path(counters.path, "part=a").iterdir():
            file.unlink()
        assert values(counters.read(), "n") == [1, 11]
        counters.recover()
        assert values(counters.spark.read.parquet(counters.path), "n") == [1, 11]


def test_write_table_overwrites_only_its_previous_output(spark, folder):
    write_table(spark.range(2), folder, "ours")
    assert write_table(spark.range(3), folder, "ours").count() == 3
    append_parquet_file(f"{folder}/theirs", "observations", [observation()])
    with pytest.raises(ValueError, match="not an earlier output"):
        write_table(spark.range(1), folder, "theirs")
    assert len(list_data_files(f"{folder}/theirs")) == 1


def test_write_table_rejects_overwriting_its_input(spark, folder):
    written_df = write_table(spark.range(2), f"{folder}/é 50%", "ours")
    with pytest.raises(ValueError, match="is an input of this job"):
        write_table(written_df.filter("id > 0"), f"{folder}/é 50%", "ours")
    assert written_df.count() == 2


def test_land_rejects_mismatched_partition_layout(spark, folder):
    append_parquet_file(folder, "landing_objects", [make_put()])
    with pytest.raises(ValueError, match="not partitioned by dt"):
        land(table(spark, "landing_objects", [make_put()]), folder)


def test_load_raises_on_missing_input(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load(spark, folder, "processed_files")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        f"{urlsplit(checkpoint_dir).path.rstrip('/')}/" in file for file in files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(spark)


def test_raw_folder_round_trips_object_keys(spark, folder):
    raw = RawFolder(spark, f"{folder}/a root+%41")
    cities = [
        "val_d'or",
        "x+y%20z",
        "são brás",
        "a%b",
        "st._a",
        "q?#[1]*",
        "_hidden",
        "a:b",
        ".y",
    ]
    safe_puts = [
        make_put(make_object_key(city), f"{{\n{city}\n}}") for city in cities
    ] + [make_put(make_object_key(date="a:b"), "")]
    unsafe_keys = [
        make_object_key("a/b"),
        make_object_key("a\0\n"),
        make_object_key("é" * 200),
        make_object_key(date="../.."),
        "../outside.json",
    ]
    puts = safe_puts + [
        make_put(object_key, "two\nlines") for object_key in unsafe_keys
    ]
    assert raw.write(table(spark, "landing_objects", puts)) == len(puts)
    expected = sorted((row["object_key"], row["body"]) for row in puts)
    assert values(raw.puts(), "object_key", "body") == expected
    assert all(
        Path(raw.root, row["object_key"]).read_text() == row["body"]
        for row in safe_puts
    )
    assert [path.name for path in Path(folder).glob("*/*")] == ["historical"]
    assert not Path(folder, "outside.json").exists()


def test_raw_folder_without_documents_reads_as_empty(spark, folder):
    assert RawFolder(spark, folder).write(table(spark, "landing_objects", [])) == 0
    assert RawFolder(spark, folder).puts().isEmpty()


class TestLandingInATable:
    @staticmethod
    def land(spark, folder: str, puts: list[dict]) -> set[str]:
        land(table(spark, "landing_objects", puts), f"{folder}/raw")
        return list_data_files(f"{folder}/raw")

    def test_rewrites_files_only_when_many_documents_are_superseded(
        self, spark, folder
    ):
        initial_files = self.land(
            spark,
            folder,
            [make_put(make_object_key(city), "old") for city in "abcdefgh"],
        )
        second_batch = [
            make_put(
                make_object_key("a", hour=hour),
                "new",
                last_modified=timestamp_at(hours=1),
            )
            for hour in (10, 11)
        ]
        files_after_append = self.land(spark, folder, second_batch)
        assert (
            initial_files < files_after_append == self.land(spark, folder, second_batch)
        )
        assert (
            values(read_puts(spark, f"{folder}/raw"), "body")
            == ["new"] * 2 + ["old"] * 7
        )

        third_batch = [
            make_put(make_object_key(city), "new", last_modified=timestamp_at(hours=2))
            for city in "bc"
        ]
        assert not files_after_append & self.land(spark, folder, third_batch)
        assert (
            values(spark.read.parquet(f"{folder}/raw"), "body")
            == ["new"] * 4 + ["old"] * 5
        )

    def test_interrupted_rewrite_appears_complete_to_readers(self, spark, folder):
        self.land(spark, folder, [make_put(body="old")])
        newer_puts = [
            make_put(make_object_key(city), "new", last_modified=timestamp_at(hours=1))
            for city in ("alby", "other")
        ]
        with stopped_at(Table, "replace_partitions"):
            self.land(spark, folder, newer_puts)
        assert values(read_puts(spark, f"{folder}/raw"), "body") == ["new", "new"]


@pytest.mark.parametrize("as_files", [False, True])
def test_land_upserts_by_key_and_preserves_store_format(spark, folder, as_files):
    initial_puts = [
        make_put(make_object_key("a"), "1"),
        make_put(make_object_key("b"), "2"),
    ]
    updates = [
        make_put(make_object_key("a"), "4", last_modified=timestamp_at(hours=2)),
        make_put(make_object_key("a"), "3"),
    ]
    land(table(spark, "landing_objects", initial_puts), f"{folder}/raw", as_files)
    land(table(spark, "landing_objects", updates), f"{folder}/raw", not as_files)
    assert is_json_folder(spark, f"{folder}/raw") == as_files
    stored_df = read_puts(spark, f"{folder}/raw").select("object_key", "body")
    assert to_records(stored_df) == [
        (make_object_key("a"), "4"),
        (make_object_key("b"), "2"),
    ]


def test_large_date_partition_is_listed_in_batches(tmp_path, monkeypatch):
    object_keys = [make_object_key(f"c{n}") for n in range(23)] + [
        make_object_key(".são+%20:"),
        make_object_key("deeper/down"),
    ]
    (tmp_path / object_keys[-1]).parent.mkdir(parents=True)
    for object_key in object_keys:
        (tmp_path / object_key).write_bytes(object_key.encode())

    class NoFullListingFileSystem(LocalFileSystem):
        def get_file_info(self, selector):
            raise AssertionError("the whole folder was listed at once")

    def list_files(fs, root: str) -> pa.Table:
        monkeypatch.setattr(
            raw_folder.filesystem, "task_filesystem", lambda uri: (fs, root)
        )
        index_batches = [pa.record_batch({"id": [0, 1]})]
        batches = list(
            raw_folder._list_file_batches(
                "", ["dt=2024-05-01", "dt=gone"], index_batches
            )
        )
        assert [len(batch) for batch in batches] == [10, 10, 5]
        return pa.Table.from_batches(batches).sort_by("object_key")

    monkeypatch.setattr(raw_folder, "FILES_PER_TASK", 10)
    local_listing = list_files(NoFullListingFileSystem(), str(tmp_path))
    assert local_listing["object_key"].to_pylist() == sorted(object_keys)
    subtree_fs = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    assert list_files(subtree_fs, tmp_path.name) == local_listing
