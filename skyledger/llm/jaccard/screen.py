"""Prefilter documents that have no near duplicate, which are the majority in most corpora.

A set with enough unique signatures to fill its quota cannot match any other. Finding these sets
requires counting all signatures, about one per word, so they are shuffled packed at six bytes each
instead of as rows:

1. Each size-bounded chunk of documents sends its distinct signatures to hash buckets.
2. Each bucket reports the signatures it received more than once back to their chunks.
3. Each chunk subtracts those from each document's surplus.

Even a signature found in a third of the corpus is sent only once per chunk. Signatures are
truncated for the shuffle; a collision can prevent a document from being pruned, but never drops a
match.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm import arrays
from skyledger.llm.jaccard.signatures import PartEnum
from skyledger.session import configured
from skyledger.sources.scratch import materialize

# A chunk has at most CHUNK_BYTES / ROW_BYTES documents with two entries each (one per band), so
# the entry indices stored in ``seats`` fit in 16 bits.
CHUNK_BYTES = 2**23
TEXT_BYTES_PER_BUCKET = 2**23
# Each batch is held off-heap and again in Python, where its arrays take about ten times its size.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# ``held``, ``unshared`` and ``surplus`` count signatures in the set's own band and the band below.
_BAND_COUNTS_TYPE = pa.list_(pa.int64())
_DOC_FIELDS = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary()}
_DOC_METADATA_TYPE = pa.struct(
    _DOC_FIELDS
    | {
        "held": _BAND_COUNTS_TYPE,
        "unshared": _BAND_COUNTS_TYPE,
        "surplus": _BAND_COUNTS_TYPE,
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "keys": pa.binary(),
        "seats": pa.binary(),
        "roster": pa.list_(_DOC_METADATA_TYPE),
    }
)
_RESULT_SCHEMA = pa.schema(_DOC_FIELDS | {"alone": pa.bool_(), "novelty": pa.float64()})
_NO_ENTRY_INDEX = 2**16 - 1


def _build_messages(**columns) -> pa.Table:
    num_rows = len(columns["chunk"])
    return pa.table(
        {name: columns.get(name, pa.nulls(num_rows)) for name in _MESSAGE_SCHEMA.names},
        _MESSAGE_SCHEMA,
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    blobs = column.drop_null().to_pylist()
    offsets = (
        arrays.lengths_to_offsets([len(blob) for blob in blobs])
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(blobs), dtype), offsets


def _duplicate_masks(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for values equal to their predecessor and values that occur more than once."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1], equals_previous[:-1] | equals_previous[1:]


def _build_chunk_messages(
    scheme: PartEnum, buckets: int, chunk_id: int, docs: pa.RecordBatch
) -> pa.Table:
    sizes, digests, keys, entry_indices = [], [], [], []
    surplus = np.zeros(2 * len(docs), np.int64)
    for texts in arrays.slices(docs["text"]):
        hashes, offsets = scheme.shingle_sets(texts)
        band_signatures = scheme.sign(hashes, offsets)
        slice_entries = (
            2 * (len(sizes) + band_signatures.owner) + band_signatures.visiting
        )
        surplus[slice_entries] = band_signatures.surplus
        entry_indices.append(
            np.repeat(slice_entries.astype(np.uint16), np.diff(band_signatures.offsets))
        )
        keys.append(band_signatures.signatures % np.uint64(buckets << 32))
        sizes.extend(np.diff(offsets).tolist())
        digests.extend(
            hashlib.sha256(hashes[start:end]).digest()[:16]
            for start, end in pairwise(offsets)
        )

    keys, entry_indices = np.concatenate(keys), np.concatenate(entry_indices)
    order = np.argsort(keys)
    keys, entry_indices = keys[order], entry_indices[order]
    equals_previous, is_shared = _duplicate_masks(keys)
    signature_counts = [
        np.bincount(indices, minlength=len(surplus))
        for indices in (entry_indices, entry_indices[~is_shared])
    ]
    band_counts = [
        arrays.as_lists(counts, np.arange(0, len(counts) + 1, 2))
        for counts in (*signature_counts, surplus)
    ]
    doc_metadata = pa.StructArray.from_arrays(
        [docs["doc_id"], pa.array(sizes), pa.array(digests), *band_counts],
        fields=list(_DOC_METADATA_TYPE),
    )

    keys, entry_indices = (
        keys[~equals_previous],
        np.where(is_shared, _NO_ENTRY_INDEX, entry_indices)[~equals_previous],
    )
    bucket_ids = (keys >> np.uint64(32)).astype(np.int64)
    offsets = np.append(np.flatnonzero(~_duplicate_masks(bucket_ids)[0]), len(keys))
    signature_messages = _build_messages(
        bucket=bucket_ids[offsets[:-1]],
        chunk=np.full(len(offsets) - 1, chunk_id),
        keys=_pack_binary(keys.astype(np.uint32), offsets),
        seats=_pack_binary(entry_indices, offsets),
    )
    # The metadata passes unchanged through an arbitrary bucket to be grouped with the responses.
    metadata_message = _build_messages(
        bucket=(arrays.mix64(np.array([chunk_id])) % np.uint64(buckets)).astype(
            np.int64
        ),
        chunk=[chunk_id],
        roster=arrays.as_lists(doc_metadata, np.array([0, len(doc_metadata)])),
    )
    return pa.concat_tables([signature_messages, metadata_message])


def _emit_signatures(
    scheme: PartEnum, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end in arrays.slice_bounds(batch["text"], CHUNK_BYTES):
            chunk_id += 1
            yield from _build_chunk_messages(
                scheme, buckets, chunk_id, batch[start:end]
            ).to_batches()


def _find_shared_signatures(messages: pa.Table) -> pa.Table:
    signature_messages = messages.filter(messages["keys"].is_valid())
    keys, offsets = _unpack_binary(signature_messages["keys"], np.uint32)
    entry_indices, _ = _unpack_binary(signature_messages["seats"], np.uint16)
    keys_with_positions = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    shared_positions = np.sort(
        keys_with_positions[_duplicate_masks(keys_with_positions >> 31)[1]] & 2**31 - 1
    )
    shared_positions = shared_positions[
        entry_indices[shared_positions] != _NO_ENTRY_INDEX
    ]
    response_offsets = np.searchsorted(shared_positions, offsets)
    responses = _build_messages(
        chunk=signature_messages["chunk"],
        seats=_pack_binary(entry_indices[shared_positions], response_offsets),
    )
    metadata_messages = messages.filter(messages["roster"].is_valid()).cast(
        _MESSAGE_SCHEMA
    )
    return pa.concat_tables(
        [responses.filter(np.diff(response_offsets) > 0), metadata_messages]
    )


def _summarise_chunk(messages: pa.Table) -> pa.Table:
    doc_metadata = messages["roster"].drop_null()[0].values
    total_counts, unique_counts, surplus = (
        doc_metadata.field(name).flatten().to_numpy().reshape(-1, 2)
        for name in ("held", "unshared", "surplus")
    )
    entry_indices, _ = _unpack_binary(messages["seats"], np.uint16)
    unique_counts = unique_counts - np.bincount(
        entry_indices, minlength=total_counts.size
    ).reshape(-1, 2)
    result_columns = {
        "alone": (total_counts - unique_counts <= surplus).all(axis=1),
        "novelty": unique_counts[:, 0] / np.maximum(total_counts[:, 0], 1),
    }
    return pa.table(
        {name: doc_metadata.field(name) for name in _DOC_FIELDS} | result_columns,
        _RESULT_SCHEMA,
    )


def prefilter_documents(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set ``digest``, ``alone`` (true if it
    provably has no match) and ``novelty`` (the fraction of its signatures found in no other row).
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(text_bytes // TEXT_BYTES_PER_BUCKET, 4 * shuffle_partitions)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort so that a retried task produces the same chunks.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    messages = sorted_docs.mapInArrow(
        partial(_emit_signatures, scheme, buckets), message_schema
    )
    responses = messages.groupBy("bucket").applyInArrow(
        _find_shared_signatures, message_schema
    )
    results = responses.groupBy("chunk").applyInArrow(
        _summarise_chunk, from_arrow_schema(_RESULT_SCHEMA)
    )
    with configured(docs.sparkSession, _SMALL_BATCH_CONF):
        return materialize(results, "screened")
