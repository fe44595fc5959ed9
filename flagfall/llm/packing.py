"""Sequence packing that places lexically similar documents together in training sequences.

The first pass computes document frequencies over the corpus. The second tokenizes the documents and sorts
them by a routing key (``route``) built from three IDF-weighted MinHashes of their terms, which tends to
co-locate documents with similar vocabulary. The sorted corpus is split into shards. Each shard builds a BM25
inverted index and fills successive windows with the unused documents that best match the window's seed.

Shard size is fixed, so the shard count grows with the corpus. Retrieval is limited to the seed's own shard,
which lets thousands of tasks pack documents without coordination.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, shiftrightunsigned

from flagfall.llm.kernels import bm25
from flagfall.llm.kernels.arrays import to_binary_array, from_binary
from flagfall.llm.tables import select_id_and_text, row_key
from flagfall.llm.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    map_texts,
    release_memory,
)
from flagfall.llm.tokenizing import Encoder

# Document frequencies are counted per hash bucket, so the broadcast table has a fixed size
# regardless of vocabulary size.
TERM_BUCKETS = 1 << 20

# Above this many shards, each task packs several shards sequentially.
MAX_TASKS = 1 << 16

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "seed_id bigint, score double, ids binary"
)

_BUCKETS_PER_ROW = 1 << 12
_PIECES_PER_BATCH = 1024
_ROUTE_HASHES = 3
_SAMPLES_PER_TASK = 64
# Per-document overhead counted towards shard size, so a shard can't hold millions of very short documents.
_DOCUMENT_BYTES = 512


@dataclass(frozen=True)
class CorpusStatistics:
    n_documents: int
    n_bytes: int
    mean_length: float
    idf: np.ndarray
    """Inverse document frequency per term bucket."""
    draws: np.ndarray
    """Random values for weighted MinHash, per routing hash and term bucket. Rarer terms tend to get smaller values."""

    @classmethod
    def of(cls, documents: DataFrame) -> "CorpusStatistics":
        """Compute statistics over all rows. Tasks produce partial counts, which are merged in parallel by bucket range."""
        partial_sums = map_partitions(
            documents.select("text"), _count_terms, "first int, counts binary"
        )
        totals = np.zeros(TERM_BUCKETS + 3, np.int64)
        for start, counts in (
            partial_sums.groupBy("first")
            .applyInArrow(_merge_counts, partial_sums.schema)
            .collect()
        ):
            totals[start : start + _BUCKETS_PER_ROW] = np.frombuffer(counts, np.int64)
        doc_frequencies, (n_documents, n_terms, n_bytes) = (
            totals[:TERM_BUCKETS],
            totals[TERM_BUCKETS:].tolist(),
        )
        idf = bm25.compute_idf(doc_frequencies, n_documents)
        hash_values = (
            np.random.default_rng(0).standard_exponential((_ROUTE_HASHES, TERM_BUCKETS))
            / idf
        )
        return cls(
            n_documents,
            n_bytes,
            max(n_terms, 1) / max(n_documents, 1),
            idf,
            hash_values.astype(np.float32),
        )

    def routes(
        self, terms: np.ndarray, offsets: np.ndarray, row_keys: np.ndarray
    ) -> np.ndarray:
        """Compute each document's routing key: 16 bits per MinHash, plus 16 row key bits as a salt to spread duplicates."""
        buckets = _term_bucket(terms)
        has_terms = np.diff(offsets) > 0
        routing_keys = np.zeros(len(row_keys), np.int64)
        for hash_values in self.draws:
            routing_keys[has_terms] |= (
                np.minimum.reduceat(
                    hash_values.take(buckets), offsets[:-1][has_terms]
                ).view(np.int32)
                & 0xFFFF
            )
            routing_keys <<= 16
        return routing_keys | row_keys & 0xFFFF


@dataclass(frozen=True)
class RetrievalPacker:
    encoder: Encoder
    window: int = 1024
    query_terms: int = 24
    shard_bytes: int = 12 << 20
    """Approximate amount of text indexed per shard, in bytes."""

    def pack(self, documents: DataFrame) -> DataFrame:
        """Pack documents into sequences and return one row per document piece. Each token appears exactly once.

        A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
        ``offset`` in ``sequence_id``. ``ids`` stores the token ids as little-endian unsigned 32-bit integers.
        ``seed_id`` and ``score`` give the seed that retrieved the document and the BM25 score, or null if none did.
        A document that overflows its window continues in the next one and becomes its seed, so only the last
        sequence of a shard can be partially filled. Sequence ids are unique but not consecutive.

        A null text is treated as empty and produces only the end token. Every row is packed, including duplicates
        and rows with a null id. Ties between neighbours resolve to the smallest id. Other columns are
        ignored, and empty input produces an empty result.
        """
        texts = select_id_and_text(documents).withColumn("key", row_key())
        statistics = documents.sparkSession.sparkContext.broadcast(
            CorpusStatistics.of(texts)
        )
        bounds = self._route_bounds(texts, statistics)
        schema = "doc_id bigint, key bigint, part int, route bigint, ids binary, terms binary, counts binary"
        tokenized = map_texts(
            texts, partial(self._prepare, statistics=statistics, bounds=bounds), schema
        )
        partitioned = tokenized.repartitionById(
            len(bounds) + 1, "part"
        ).sortWithinPartitions("route", "key")
        return map_partitions(
            partitioned.drop("route", "key"),
            partial(self._pack_range, statistics=statistics),
            PIECES_SCHEMA,
        )

    def _route_bounds(self, texts: DataFrame, statistics: Broadcast) -> np.ndarray:
        """Estimate range partition bounds for the routing key from a sample weighted by text size.

        ``repartitionByRange`` would balance rows rather than bytes, and its sampling pass would tokenize everything again.
        """

        def compute_routing_keys(chunk: pa.RecordBatch) -> Columns:
            terms, _, offsets = bm25.term_counts(chunk["text"])
            return {
                "route": statistics.value.routes(
                    terms, offsets, chunk["key"].to_numpy()
                )
            }

        total_bytes = (
            statistics.value.n_bytes + _DOCUMENT_BYTES * statistics.value.n_documents
        )
        n_tasks = min(-(-total_bytes // self.shard_bytes), MAX_TASKS)
        if n_tasks < 2:
            return np.zeros(0, np.int64)
        row_bytes = coalesce(octet_length("text"), lit(0)) + _DOCUMENT_BYTES
        sampled = texts.filter(
            shiftrightunsigned("key", 16) / 2.0**48
            < row_bytes * (_SAMPLES_PER_TASK * n_tasks / total_bytes)
        )
        routing_keys = np.sort(
            map_texts(sampled, compute_routing_keys, "route bigint")
            .distinct()
            .toArrow()["route"]
            .to_numpy()
        )
        return np.array(
            [
                key_range[0]
                for key_range in np.array_split(routing_keys, n_tasks)[1:]
                if len(key_range)
            ],
            np.int64,
        )

    def _prepare(
        self, chunk: pa.RecordBatch, statistics: Broadcast, bounds: np.ndarray
    ) -> Columns:
        terms, counts, offsets = bm25.term_counts(chunk["text"])
        routing_keys = statistics.value.routes(terms, offsets, chunk["key"].to_numpy())
        return {
            "doc_id": chunk["doc_id"],
            "key": chunk["key"],
            "part": np.searchsorted(bounds, routing_keys, "right"),
            "route": routing_keys,
            "ids": to_binary_array(*self.encoder.encode(chunk["text"])),
            "terms": to_binary_array(terms, offsets),
            # Clipping to 16 bits is safe because BM25 saturates at much lower term frequencies.
            "counts": to_binary_array(
                np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
            ),
        }

    def _pack_range(
        self, batches: Iterator[pa.RecordBatch], statistics: Broadcast
    ) -> Iterator[Columns]:
        self.encoder.unload()
        n_sequences = 0
        for packed in map(
            partial(self._arrange, corpus=statistics.value), self._shards(batches)
        ):
            yield from self._cut(
                packed, (packed["part"][0].as_py() << 32) + n_sequences
            )
            n_sequences += -(
                -len(from_binary(packed["ids"], self.encoder.dtype)[0]) // self.window
            )

    def _arrange(
        self, shard: pa.RecordBatch, corpus: CorpusStatistics
    ) -> pa.RecordBatch:
        """Return a shard's documents in packing order, with ``seed_id`` and ``score``. The index is released on return."""
        terms, offsets = from_binary(shard["terms"], np.uint32)
        counts, _ = from_binary(shard["counts"], np.uint16)
        index = bm25.InvertedIndex(
            terms, counts, offsets, corpus.idf[_term_bucket(terms)], corpus.mean_length
        )
        doc_lengths = np.diff(from_binary(shard["ids"], self.encoder.dtype)[1])
        order, seed_indices, scores = zip(
            *self._fill_windows(index, doc_lengths.tolist())
        )
        packed = shard.select(["doc_id", "part", "ids"]).take(pa.array(order))
        packed = packed.append_column(
            "seed_id", shard["doc_id"].take(pa.array(seed_indices, pa.int64()))
        )
        return packed.append_column("score", pa.array(scores, pa.float64()))

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition as one shard, or as several if it far exceeds the target shard size."""
        buffer, buffered_bytes = [], 0
        for chunk in iter_chunks(batches, "ids"):
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes + _DOCUMENT_BYTES * chunk.num_rows
            if buffered_bytes >= 2 * self.shard_bytes:
                yield _drain_batches(buffer)
                buffered_bytes = 0
        if buffer:
            yield _drain_batches(buffer)

    def _fill_windows(
        self, index: bm25.InvertedIndex, doc_lengths: list[int]
    ) -> Iterator[tuple[int, int | None, float | None]]:
        """Yield each document's index in packing order, with the seed that retrieved it and its score."""
        unused_indices = (
            doc_index
            for doc_index in range(len(doc_lengths))
            if index.unused[doc_index]
        )
        seed_index = None
        neighbours = iter(())
        tokens_in_window = 0
        for _ in doc_lengths:
            doc_index, score = next(neighbours, None) or (next(unused_indices), None)
            index.use(doc_index)
            yield doc_index, None if score is None else seed_index, score
            tokens_in_window += doc_lengths[doc_index]
            if score is None or tokens_in_window >= self.window:
                seed_index = doc_index
                neighbours = index.neighbours(doc_index, self.query_terms)
            tokens_in_window %= self.window

    def _cut(self, packed: pa.RecordBatch, first_sequence_id: int) -> Iterator[Columns]:
        token_ids, offsets = from_binary(packed["ids"], self.encoder.dtype)
        all_boundaries = np.union1d(offsets, np.arange(0, len(token_ids), self.window))
        for batch_start in range(0, len(all_boundaries) - 1, _PIECES_PER_BATCH):
            boundaries = all_boundaries[
                batch_start : batch_start + _PIECES_PER_BATCH + 1
            ]
            doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            yield {
                **{
                    name: packed[name].take(doc_indices)
                    for name in ("doc_id", "seed_id", "score")
                },
                "start": boundaries[:-1] - offsets[doc_indices],
                "length": np.diff(boundaries),
                "doc_tokens": offsets[doc_indices + 1] - offsets[doc_indices],
                "sequence_id": first_sequence_id + boundaries[:-1] // self.window,
                "offset": boundaries[:-1] % self.window,
                "ids": to_binary_array(
                    token_ids[boundaries[0] : boundaries[-1]].astype("<u4"),
                    boundaries - boundaries[0],
                ),
            }


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and sort by ``doc_id``. Clears ``buffer`` to free memory before packing."""
    shard = pa.concat_batches(buffer)
    buffer.clear()
    shard = shard.sort_by("doc_id")
    release_memory()
    return shard


def _term_bucket(terms: np.ndarray) -> np.ndarray:
    return terms & np.uint32(TERM_BUCKETS - 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a partition's counts in slices: document frequency per term bucket, then document, term and byte totals."""
    totals = np.zeros(TERM_BUCKETS + 3, np.int64)
    for chunk in iter_chunks(batches):
        terms, counts, _ = bm25.term_counts(chunk["text"])
        np.add.at(totals, _term_bucket(terms).astype(np.intp), 1)
        totals[TERM_BUCKETS:] += (
            chunk.num_rows,
            counts.sum(),
            len(from_binary(chunk["text"], np.uint8)[0]),
        )
    if totals[TERM_BUCKETS]:
        bounds = np.append(np.arange(0, len(totals), _BUCKETS_PER_ROW), len(totals))
        yield {"first": bounds[:-1], "counts": to_binary_array(totals, bounds)}


def _merge_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        from_binary(batch["counts"], np.int64)[0]
        .reshape(batch.num_rows, -1)
        .sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"first": pa.array(key), "counts": [total.tobytes()]})
