"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents. At inference it classifies every byte,
and a document's language probabilities are the mean over its bytes. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from flagfall.errors import JobError
from flagfall.llm.kernels.arrays import from_binary, lengths_to_offsets
from flagfall.llm.kernels.gru import PADDING, BidirectionalGru
from flagfall.llm.kernels.words import lower_ascii
from flagfall.llm.tables import row_key, unique_column_name
from flagfall.llm.tasks import Columns, with_text_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Texts are split into windows of this many bytes and processed as a batch, so a very long text
# takes no more recurrent steps than a short one.
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class Training:
    max_examples: int = 16_000
    """Maximum number of documents to sample, split evenly across languages."""
    excerpt_bytes: int = 1024
    """Maximum excerpt size per document. The start offset is chosen by hash."""
    units: int = 8
    """Hidden state size per direction. Increase it for many or closely related languages."""
    steps: int = 240
    batch_windows: int = 96
    window_bytes: int = 64
    learning_rate: float = 0.03
    seed: int = 7


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: BidirectionalGru | None

    @classmethod
    def fit(
        cls, documents: DataFrame, config: Training = Training()
    ) -> "LanguageIdentifier":
        """Train on a sample of the ``text`` and ``lang`` columns. The sample is independent of partitioning.

        Rows with a null ``lang`` or no letters are ignored. If no rows remain, the returned model
        has no languages and labels every text as undetermined.
        """
        sample = _sample_excerpts(documents, config)
        if not sample.num_rows:
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(config.seed)
        network = BidirectionalGru.random(config.units, len(languages), rng)
        network.train(
            _generate_balanced_batches(sample["excerpt"], labels, config, rng),
            config.steps,
            config.learning_rate,
        )
        return cls(tuple(languages), network)

    def identify(self, documents: DataFrame, keep_text: bool = True) -> DataFrame:
        """Add the most likely language (``lang_pred``) and its probability (``score``) to every row.

        Predictions use only ``text``. A text that is null or has no letters gets ``und`` with score 0.
        Ties resolve to the language that sorts first. Duplicate rows and null ids are preserved, and
        existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        schema = "lang_pred string, score double"
        return with_text_columns(
            documents, self._predict, schema, keep_text, _CHUNK_BYTES
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows where a known language scores at least ``min_score``, preserving all columns."""

        def check_min_score(texts: pa.Array) -> Columns:
            scores = self._predict(texts)["score"]
            return {flag_column: (scores > 0) & (scores >= min_score)}

        if self.network is None:
            return documents.filter(col("text").rlike(_LETTER))
        flag_column = unique_column_name(documents, "accepted")
        return (
            with_text_columns(
                documents, check_min_score, f"{flag_column} boolean", True, _CHUNK_BYTES
            )
            .filter(flag_column)
            .drop(flag_column)
        )

    def _predict(self, texts: pa.Array) -> Columns:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts.fill_null(""), _LETTER)
        )
        if self.network is not None and len(valid_indices):
            windows, offsets = _build_windows(texts.take(valid_indices))
            prob_sums = np.add.reduceat(
                self.network.pooled(windows), offsets[:-1], dtype=np.float64
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                prob_sums.argmax(axis=1)
            ]
            scores[valid_indices] = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return {"lang_pred": predictions, "score": scores}


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows, one per column, along with each text's window offset."""
    data, byte_offsets = from_binary(texts, np.uint8)
    window_offsets = lengths_to_offsets(-(-np.diff(byte_offsets) // WINDOW_BYTES))
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, PADDING, np.uint8)
    for dest, start, end in zip(
        (window_offsets * WINDOW_BYTES).tolist(),
        byte_offsets[:-1].tolist(),
        byte_offsets[1:].tolist(),
    ):
        padded[dest : dest + end - start] = data[start:end]
    return lower_ascii(padded).reshape(-1, WINDOW_BYTES).T, window_offsets


def _sample_excerpts(documents: DataFrame, config: Training) -> pa.Table:
    """Return ``lang`` and ``excerpt`` for a sample of up to ``max_examples`` documents, stratified by language."""
    labelled = documents.select(col("lang").cast("string"), "text", "doc_id")
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise JobError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages."
        )
    if not lang_counts:
        return pa.table({"lang": [], "excerpt": []})
    stratum_size = create_map(
        *[lit(value) for entry in lang_counts.items() for value in entry]
    )[col("lang")]
    sample_hash = xxhash64(row_key(), lit(config.seed))
    # Approximate rank of the row in a random ordering of its language's documents.
    rank = pmod(sample_hash, lit(1 << 52)) / (1 << 52) * stratum_size
    max_offset = greatest(octet_length("text") - config.excerpt_bytes, lit(0))
    first_byte = (pmod(sample_hash, max_offset + 1) + 1).cast("int")
    excerpt = col("text").cast("binary").substr(first_byte, lit(config.excerpt_bytes))
    sampled = labelled.select("lang", excerpt.alias("excerpt"), rank.alias("rank"))
    sampled = sampled.filter(col("rank") < config.max_examples / len(lang_counts))
    return (
        sampled.orderBy("rank", "lang")
        .limit(config.max_examples)
        .drop("rank")
        .toArrow()
    )


def _generate_balanced_batches(
    excerpts: pa.ChunkedArray,
    labels: np.ndarray,
    config: Training,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of windows at random offsets indefinitely, sampling each language with equal probability."""
    data, offsets = from_binary(excerpts, np.uint8)
    data = lower_ascii(data)
    sample_weights = 1 / np.bincount(labels)[labels]
    sample_weights /= sample_weights.sum()
    while True:
        batch_indices = rng.choice(len(labels), config.batch_windows, p=sample_weights)
        starts = offsets[batch_indices]
        ends = offsets[batch_indices + 1]
        positions = rng.integers(
            starts, np.maximum(ends - config.window_bytes, starts), endpoint=True
        )
        positions = positions + np.arange(config.window_bytes)[:, None]
        yield np.where(
            positions < ends, data.take(positions, mode="clip"), np.uint8(PADDING)
        ), labels[batch_indices]
