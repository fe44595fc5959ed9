"""Match seeds to their first occurrence in the corpus.

There can be one seed per word, so seeds are shuffled as packed blocks of records rather than as rows.
They are first partitioned by hash; those found in an earlier document are then repartitioned by ``doc_id``.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from flagfall.llm.kernels.arrays import (
    to_binary_array,
    from_binary,
    mix64,
    is_run_start,
)
from flagfall.llm.kernels.chaining import compute_minimizers
from flagfall.llm.kernels.words import Words
from flagfall.llm.tables import materialize_and_cleanup
from flagfall.llm.tasks import Columns, iter_chunks, map_partitions

MATCH_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("length", "<i4"),
        ("doc_id", "<i8"),
        ("diagonal", "<i4"),
        ("source_id", "<i8"),
    ]
)
"""A span of words at ``start`` that also occurs in the source document at ``start + diagonal``."""

_SEED_DTYPE = np.dtype([("hash", "<u8"), ("position", "<i4"), ("doc_id", "<i8")])
_TEXT_BYTES_PER_TASK = 12 << 20
_SEEDS_PER_READ = 1 << 19
_SLOT_BITS = 23
# Dense seeds (one per word) are larger than the texts, so shuffle one subset of the hashes at a time.
_DENSE_SHARES = 2


@dataclass(frozen=True)
class SeedMatcher:
    """Finds seed matches across documents.

    Results are materialized rows with a ``doc_id`` and a subset of its ``matches`` as ``MATCH_DTYPE`` records.
    """

    texts: DataFrame
    tasks: int

    @classmethod
    def of(cls, texts: DataFrame) -> "SeedMatcher":
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        return cls(texts, n_bytes // _TEXT_BYTES_PER_TASK + 2)

    def of_every_run(self, width: int) -> DataFrame:
        return reduce(
            DataFrame.union,
            [self._matches(width, share) for share in range(_DENSE_SHARES)],
        )

    def of_minimizers(self, width: int) -> DataFrame:
        return self._matches(width, None)

    def _matches(self, width: int, share: int | None) -> DataFrame:
        df = self.texts
        for stage in (partial(_generate_seeds, share=share), _match_seeds_to_sources):
            df = map_partitions(
                df,
                partial(stage, width=width, tasks=self.tasks),
                "task int, block binary",
            )
            df = df.repartitionById(self.tasks, "task")
        return materialize_and_cleanup(
            map_partitions(
                df, _group_matches_by_document, "doc_id bigint, matches binary"
            )
        )


def merged(matches: np.ndarray) -> np.ndarray:
    """Sort matches by document, source and diagonal, and merge overlapping or adjacent ones in each group."""
    group_keys = ("doc_id", "source_id", "diagonal")
    matches = matches.take(
        np.lexsort([matches[name] for name in ("start", *group_keys[::-1])])
    )
    group_offsets = (
        np.cumsum(
            np.logical_or.reduce([is_run_start(matches[name]) for name in group_keys])
        )
        << 32
    )
    starts = group_offsets + matches["start"]
    running_max_end = np.maximum.accumulate(starts + matches["length"])
    is_span_start = starts > np.append(0, running_max_end)[:-1]
    matches = matches[is_span_start]
    matches["length"] = (
        running_max_end[np.roll(is_span_start, -1)] - starts[is_span_start]
    )
    return matches


def _partition_by_hash(records: np.ndarray, hashes: np.ndarray, tasks: int) -> Columns:
    partition_ids = ((hashes >> np.uint64(8)) % np.uint64(tasks)).astype(
        np.min_scalar_type(tasks)
    )
    order = np.argsort(partition_ids, kind="stable")
    block_starts = np.flatnonzero(is_run_start(partition_ids[order]))
    blocks = to_binary_array(records.take(order), np.append(block_starts, len(order)))
    return {
        "task": partition_ids[order[block_starts]].astype(np.int32),
        "block": blocks,
    }


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], width: int, tasks: int, share: int | None
) -> Iterator[Columns]:
    """Yield seeds for the ``width``-word n-grams in hash subset ``share``, or for the minimizers if it is None."""
    for chunk in iter_chunks(batches):
        words = Words.split(chunk["text"])
        if share is None:
            hashes, text_indices, positions = compute_minimizers(words, width)
        else:
            hashes, text_indices, ngram_starts = words.grams(width)
            selected = np.flatnonzero(hashes.astype(np.uint8) % _DENSE_SHARES == share)
            hashes = hashes[selected]
            text_indices = text_indices[selected]
            positions = ngram_starts[selected] - words.offsets[text_indices]
        seeds = np.empty(len(hashes), _SEED_DTYPE)
        seeds["hash"], seeds["position"], seeds["doc_id"] = (
            hashes,
            positions,
            chunk["doc_id"].to_numpy()[text_indices],
        )
        yield _partition_by_hash(seeds, hashes, tasks)


def _hash_slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds["hash"] >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _find_colliding_slots(seed_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Return a mask of slots with multiple seeds. Most seeds are alone in their slot, so can't be duplicates."""
    is_occupied, has_collision = np.zeros((2, 1 << _SLOT_BITS), bool)
    for seeds in seed_batches:
        slots = np.sort(_hash_slots(seeds))
        has_collision[slots[is_occupied[slots] | ~is_run_start(slots)]] = True
        is_occupied[slots] = True
    return has_collision


def _get_first_occurrences(seeds: np.ndarray) -> np.ndarray:
    """Return the seed with the lowest ``(doc_id, position)`` for each hash."""
    seeds = seeds.take(np.argsort(seeds["hash"]))
    for name in ("doc_id", "position"):
        is_group_start = is_run_start(seeds["hash"])
        group_min = np.minimum.reduceat(seeds[name], np.flatnonzero(is_group_start))
        seeds = seeds.compress(seeds[name] == group_min[np.cumsum(is_group_start) - 1])
    return seeds


def _match_seeds_to_sources(
    batches: Iterator[pa.RecordBatch], width: int, tasks: int
) -> Iterator[Columns]:
    """Match each seed to its first occurrence, if that is in an earlier document.

    Seeds are spilled to disk and only distinct ones stay in memory, so a hot seed can't exhaust it.
    """
    with tempfile.TemporaryFile() as spill_file:
        for batch in batches:
            spill_file.write(from_binary(batch["block"], np.uint8)[0])

        def read_spilled_seeds() -> Iterator[np.ndarray]:
            spill_file.seek(0)
            while content := spill_file.read(_SEEDS_PER_READ * _SEED_DTYPE.itemsize):
                yield np.frombuffer(content, _SEED_DTYPE)

        has_collision, first_seeds = _find_colliding_slots(
            read_spilled_seeds()
        ), np.zeros(0, _SEED_DTYPE)
        for seeds in read_spilled_seeds():
            seeds = seeds.compress(has_collision[_hash_slots(seeds)])
            first_seeds = _get_first_occurrences(
                np.concatenate([first_seeds.view(np.uint8), seeds.view(np.uint8)]).view(
                    _SEED_DTYPE
                )
            )
        sorted_hashes = first_seeds["hash"].copy()
        for seeds in read_spilled_seeds():
            seeds = seeds.compress(has_collision[_hash_slots(seeds)])
            order, source_indices = np.argsort(seeds["hash"]), np.empty(
                len(seeds), np.intp
            )
            source_indices[order] = np.searchsorted(sorted_hashes, seeds["hash"][order])
            sources = first_seeds.take(source_indices)
            has_earlier_source = seeds["doc_id"] > sources["doc_id"]
            seeds, sources = seeds.compress(has_earlier_source), sources.compress(
                has_earlier_source
            )
            matches = np.empty(len(seeds), MATCH_DTYPE)
            matches["doc_id"], matches["start"], matches["length"] = (
                seeds["doc_id"],
                seeds["position"],
                width,
            )
            matches["source_id"], matches["diagonal"] = (
                sources["doc_id"],
                sources["position"] - seeds["position"],
            )
            yield _partition_by_hash(
                matches, mix64(seeds["doc_id"].astype(np.uint64)), tasks
            )


def _group_matches_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if buffers := [from_binary(batch["block"], np.uint8)[0] for batch in batches]:
        matches = merged(np.concatenate(buffers).view(MATCH_DTYPE))
        doc_starts = np.flatnonzero(is_run_start(matches["doc_id"]))
        yield {
            "doc_id": matches["doc_id"][doc_starts],
            "matches": to_binary_array(matches, np.append(doc_starts, len(matches))),
        }
