"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of the labelled texts per partition and aggregates the counts in Spark.
The log-probability matrix (languages by buckets) is broadcast. Scoring multiplies it by the sparse
n-gram count matrix of each batch. Texts are never shuffled or truncated.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from skyledger.llm import arrays
from skyledger.sources.scratch import materialized

UNDETERMINED = "und"
# Maximum number of log-probabilities (four bytes each) to collect and broadcast.
MAX_MODEL_CELLS = 2**25

_WINDOW = 2**17
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterGrams:
    """Lower-cased character n-grams of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield bounded compressed sparse row (CSR) blocks that sum to the n-gram count matrix.

        Each block holds a row slice, the row start offsets and one bucket per n-gram. N-grams that
        cross a text boundary go to the sentinel bucket at index ``buckets``, which is ignored.
        """
        padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
        offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, " " * self.longest]).encode("utf-32-le"), "<u4"
        )
        for start in range(0, offsets[-1], _WINDOW):
            end = min(start + _WINDOW, offsets[-1])
            rows = slice(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            )
            hashes = np.ones(end - start, np.uint32)
            for shift in range(self.longest):
                next_chars = code_points[start + shift : end + shift]
                hashes = ((hashes ^ (hashes >> 15)) + next_chars) * _MULTIPLIER
                columns = (hashes >> (32 - self.bits)).astype(np.intp)
                boundary_idx = (
                    offsets[1:][rows, None] - start - 1 - np.arange(shift)
                ).ravel()
                columns[
                    boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(columns))]
                ] = self.buckets
                yield rows, np.maximum(offsets[rows] - start, 0), columns


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages with their log-priors and per-bucket log-probabilities."""

    grams: CharacterGrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and its posterior probability, ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        is empty. Ties go to the first language in sort order.
        """

        @arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(chunk) for chunk in arrays.slices(texts)]
            )

        return identify(text)

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(self.languages), len(texts)))
        for rows, starts, columns in self.grams.sparse_blocks(texts):
            for total, weights in zip(sums, self.log_probabilities.value):
                total[rows] += np.add.reduceat(
                    weights.take(columns), starts, dtype=np.float64
                )
        return sums.T

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            # N-grams of different lengths carry redundant evidence, so average over the lengths.
            log_joint = (
                self._log_likelihoods(texts) / self.grams.longest + self.log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letters = np.asarray(
                pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            )
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = posterior[has_letters]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def _count_grams(
    grams: CharacterGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket; the last bucket holds the text count."""
    counts = defaultdict(lambda: np.zeros(grams.buckets + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_counts = counts[language]
            _check_model_size(len(counts), grams)
            bucket_counts[-1] += len(texts)
            for chunk in arrays.slices(texts):
                for _, _, columns in grams.sparse_blocks(chunk):
                    bucket_counts[:-1] += np.bincount(
                        columns, minlength=len(bucket_counts)
                    )[:-1]
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {"lang": labels, "at": nonzero_buckets, "n": bucket_counts[nonzero_buckets]}
        )


def _check_model_size(n_languages: int, grams: CharacterGrams) -> None:
    if n_languages * grams.buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{n_languages} languages need fewer hash bits than {grams.bits}"
        )


def train_language_model(
    labelled: DataFrame,
    grams: CharacterGrams = CharacterGrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on all rows with non-null ``text`` and ``lang``, including duplicates.

    ``smoothing`` is added to every count. If there are no such rows, the model has no languages.
    """
    examples = labelled.select("text", "lang").dropna()
    partial_counts = examples.mapInArrow(
        partial(_count_grams, grams), "lang string, at long, n long"
    )
    total_counts = partial_counts.groupBy("lang", "at").agg(F.sum("n").alias("n"))
    with materialized(total_counts, "gram-counts") as gram_counts:
        languages = sorted(
            row.lang for row in gram_counts.filter(col("at") == grams.buckets).collect()
        )
        _check_model_size(len(languages), grams)
        cells = gram_counts.toArrow()

    counts = np.zeros((len(languages), grams.buckets + 1))
    language_idx = pc.index_in(cells["lang"], pa.array(languages, pa.string()))
    counts[language_idx.to_numpy(), cells["at"].to_numpy()] = cells["n"].to_numpy()
    text_counts = counts[:, -1]
    smoothed = counts[:, :-1] + smoothing
    log_probs = np.zeros(counts.shape, np.float32)
    log_probs[:, :-1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    broadcast_log_probs = labelled.sparkSession.sparkContext.broadcast(log_probs)
    return LanguageModel(
        grams, languages, np.log(text_counts / text_counts.sum()), broadcast_log_probs
    )
