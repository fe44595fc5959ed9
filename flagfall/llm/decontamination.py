"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if non-overlapping spans of matching words cover enough of the item. The
spans can occur anywhere and in any order, so leaks are detected despite reordered sentences or inserted words.

A *seed* is an n-gram of ``min_match`` words. A single scan reduces each document to the spans whose seeds
pass a Bloom filter of the benchmark seeds. Documents and items are then joined on seed, and each candidate pair
is tiled. The filter size is capped, so the benchmark can be arbitrarily large, and no document text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from flagfall.llm.kernels.arrays import to_binary_array, to_list_array
from flagfall.llm.kernels.tiling import find_greedy_tiles
from flagfall.llm.kernels.words import Words
from flagfall.llm.tables import (
    left_join_results,
    select_id_and_text,
    materialize_for_join,
    row_key,
    materialize_and_cleanup,
    sanitized_text,
    anti_join,
)
from flagfall.llm.tasks import Columns, iter_chunks, map_partitions, map_texts
from flagfall.operators.relational import broadcast_if_small

MAX_FILTER_WORDS = 1 << 21
"""Bloom filter size limit in 64-bit words (16 MiB). Saturation adds false positives but doesn't change results."""

_TILING_SCHEMA = (
    "key bigint, doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


@dataclass(frozen=True)
class TilingDecontaminator:
    """Detect documents that leak items from a benchmark with ``item_id`` and ``text`` columns.

    Matching ignores case and ASCII punctuation. On either side, null texts and texts with fewer than
    ``min_match`` words never match. Only the text is compared, so null and duplicate ids pass through, and
    duplicate items count once. Other columns are ignored. If either input is empty, no leaks are reported.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (in words) for pairs meeting ``min_coverage``."""
        return self._leaks(documents, benchmark).drop("key")

    def mark(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``coverage`` of each row's highest-coverage leak.

        Ties are broken by the smallest item id. Existing columns with these names are overwritten.
        """
        top_item_id = min_by("item_id", struct(-col("coverage"), "item_id")).alias(
            "item_id"
        )
        leaks_by_key = self._leaks(documents, benchmark).groupBy("key")
        summary_df = leaks_by_key.agg(
            count("*").alias("n_items"),
            top_item_id,
            F.max("coverage").alias("coverage"),
        )
        marked_df = left_join_results(documents, row_key(), summary_df).withColumn(
            "contaminated", col("n_items").isNotNull()
        )
        return marked_df.withColumns(
            {name: coalesce(name, lit(0)) for name in ("n_items", "coverage")}
        )

    def clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated documents, preserving all columns."""
        return anti_join(
            documents,
            row_key(),
            self._leaks(documents, benchmark).select("key").distinct(),
        )

    def _leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        items_df = self._items(benchmark)
        seeds = items_df.select(
            "item", "needed", posexplode("seeds").alias("position", "seed")
        )
        bloom = documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(seeds)
        )
        schema = "key bigint, doc_id bigint, seeds array<bigint>, words binary, positions binary"
        keyed_df = select_id_and_text(documents).withColumn("key", row_key())
        spans_df = map_texts(keyed_df, partial(self._stretches, bloom=bloom), schema)
        candidates_df = materialize_and_cleanup(
            spans_df.filter(size("seeds") > 0).distinct()
        )

        hits = candidates_df.select(
            "key", explode(array_distinct("seeds")).alias("seed")
        )
        pairs_df = (
            hits.join(materialize_for_join(self._decisive_seeds(seeds, hits)), "seed")
            .select("key", "item")
            .distinct()
        )
        pairs_df = pairs_df.join(candidates_df.drop("seeds"), "key").join(
            broadcast_if_small(items_df).drop("seeds"), "item"
        )
        return map_partitions(pairs_df, self._tile, _TILING_SCHEMA)

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct item's word hashes, seeds and minimum matched word count for a leak (``needed``)."""

        def tokenize_items(chunk: pa.RecordBatch) -> Columns:
            words = Words.terms(chunk["text"])
            seeds, row_indices, _ = words.grams(self.min_match)
            return {
                "item": chunk["item"],
                "item_id": chunk["item_id"],
                "needed": np.maximum(
                    np.ceil(self.min_coverage * words.counts - 1e-9), 1
                ).astype(np.int64),
                "item_words": to_binary_array(words.hashes, words.offsets),
                "seeds": to_list_array(
                    seeds.view(np.int64),
                    np.searchsorted(row_indices, np.arange(chunk.num_rows + 1)),
                ),
            }

        items_df = benchmark.select(
            col("item_id").cast("bigint"), sanitized_text().alias("text")
        ).distinct()
        schema = "item bigint, item_id bigint, needed bigint, item_words binary, seeds array<bigint>"
        return materialize_and_cleanup(
            map_texts(
                items_df.withColumn("item", xxhash64("item_id", "text")),
                tokenize_items,
                schema,
            )
        )

    def _stretches(self, chunk: pa.RecordBatch, bloom: Broadcast) -> Columns:
        """Return each text's seeds that pass the Bloom filter and the words they cover. No other word can be tiled."""
        words = Words.terms(chunk["text"])
        seeds, _, seed_starts = words.grams(self.min_match)
        slots, masks = _bloom_positions(seeds, len(bloom.value))
        hit_indices = np.flatnonzero(bloom.value.take(slots) & masks == masks)
        is_covered = np.zeros(len(words.hashes), bool)
        is_covered[seed_starts[hit_indices, None] + np.arange(self.min_match)] = True
        # Keep the word after each span as a zero sentinel so tiles can't cross span boundaries.
        word_indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
        offsets = np.searchsorted(word_indices, words.offsets)
        return {
            "key": chunk["key"],
            "doc_id": chunk["doc_id"],
            "seeds": to_list_array(
                seeds[hit_indices].view(np.int64),
                np.searchsorted(seed_starts[hit_indices], words.offsets),
            ),
            "words": to_binary_array(
                words.hashes[word_indices] * is_covered[word_indices], offsets
            ),
            "positions": to_binary_array(
                (word_indices - np.repeat(words.offsets[:-1], np.diff(offsets))).astype(
                    np.int32
                ),
                offsets,
            ),
        }

    def _decisive_seeds(self, seeds: DataFrame, hits: DataFrame) -> DataFrame:
        """Prefix-filter each item's seeds so that every document leaking the item still contains at least one.

        The item's most frequent seeds in the corpus are pruned while their combined coverage is below the
        threshold. This causes no false negatives, and stops a common phrase from producing a cross join.
        """
        frequency_key = struct("count", "seed")
        seed_counts_df = seeds.join(
            materialize_for_join(hits.groupBy("seed").count()), "seed"
        )
        words_df = seed_counts_df.withColumn(
            "word", explode(sequence("position", col("position") + self.min_match - 1))
        )
        words_df = words_df.groupBy("item", "needed", "word").agg(
            F.max(frequency_key).alias("limit")
        )
        rank = row_number().over(Window.partitionBy("item").orderBy(desc("limit")))
        cutoffs_df = (
            words_df.withColumn("place", rank)
            .filter("place = needed")
            .select("item", "limit")
        )
        return (
            seed_counts_df.join(cutoffs_df, "item")
            .filter(frequency_key <= col("limit"))
            .select("seed", "item")
            .distinct()
        )

    def _tile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "words"):
            leak_indices, coverages, tilings = [], [], []
            for row_index, pair in enumerate(chunk.to_pylist()):
                item_words = np.frombuffer(pair["item_words"], np.uint64)
                tiles = find_greedy_tiles(
                    item_words, np.frombuffer(pair["words"], np.uint64), self.min_match
                )
                n_covered = sum(length for _, _, length in tiles)
                if n_covered >= pair["needed"]:
                    positions = np.frombuffer(pair["positions"], np.int32)
                    leak_indices.append(row_index)
                    coverages.append(n_covered / len(item_words))
                    tilings.append(
                        [
                            (item_start, positions[index], length)
                            for item_start, index, length in tiles
                        ]
                    )
            matches = chunk.select(["key", "doc_id", "item_id"]).take(
                pa.array(leak_indices, pa.int64())
            )
            yield {
                **dict(zip(matches.column_names, matches.columns)),
                "coverage": coverages,
                "tiles": tilings,
            }


def _bloom_positions(seeds: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter word index and the mask of its two bits within that word."""
    one, six_bit_mask = np.uint64(1), np.uint64(63)
    masks = one << (seeds & six_bit_mask) | one << (
        seeds >> np.uint64(6) & six_bit_mask
    )
    return (seeds >> np.uint64(12)).view(np.int64) & (n_words - 1), masks


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_words = min(4 << seeds.count().bit_length(), MAX_FILTER_WORDS)

    def compute_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            slots, masks = _bloom_positions(
                batch["seed"].to_numpy().view(np.uint64), n_words
            )
            yield {"slot": slots, "bits": masks.view(np.int64)}

    positions_df = map_partitions(
        seeds.select("seed"), compute_positions, "slot bigint, bits bigint"
    )
    slot_masks = (
        positions_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom.view(np.uint64)
