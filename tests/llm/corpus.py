"""Helpers for building synthetic text and small test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

SYLLABLES = {
    "en": "th er ing an wh ed ly st".split(),
    "de": "sch ung keit ei ü ß ge tz".split(),
    "ru": "ов ни ст ра ть ое жи ка".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size count digest key row hash item words place node shard slot offset lot score label id "
    "first term found spans pattern copies rank _rank side_doc_id host path verdict point"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate deterministic text in one of three synthetic languages."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with generated ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def make_arrow_table(rows, schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Create an Arrow table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows, schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, adding ``CONFLICTING_COLUMNS`` so all tests cover name collisions."""
    table = make_arrow_table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("theirs", len(table)))
    return spark.createDataFrame(table)


def write_data_folder(path, **tables: pa.Table) -> str:
    """Write each table as a Parquet file under ``path`` and return the path."""
    for name, table in tables.items():
        pq.write_table(table, f"{path}/{name}.parquet")
    return str(path)


def read(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
