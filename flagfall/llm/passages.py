"""Substring deduplication using seed-chain-align, as in genome mapping.

1. Seed each document with all k-mers short enough that some must survive the allowed edits, plus longer
   minimizer k-mers, which still identify the source when the short ones are common phrases. Each seed is
   joined to its first occurrence in the corpus, so a passage shared by a million documents produces a million
   matches rather than one per pair.
2. Chain each document's collinear matches per source, with a gap penalty.
3. Align each chain to its source word by word, to span edits and find the exact boundaries.
4. Remove a passage when overlapping alignments cover enough words. The alignments may have different sources,
   since parts of a passage may have appeared before the whole.
5. All of a passage's seeds can resolve to such an earlier part, so every n-gram of ``min_words`` words is also
   matched to its own first occurrence. This guarantees that exact duplicates are removed.

Raw text is not shuffled for matching; only the word hashes of documents involved in a chain are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    listagg,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from flagfall.llm.kernels.arrays import (
    to_binary_array,
    from_binary,
    parent_indices,
    is_run_start,
)
from flagfall.llm.kernels.chaining import (
    REACH,
    Alignment,
    Match,
    align,
    allowed_edits,
    find_chains,
    find_passage_through_match,
)
from flagfall.llm.kernels.words import Words
from flagfall.llm.seed_matches import MATCH_DTYPE, SeedMatcher, merged
from flagfall.llm.tables import (
    left_join_results,
    select_id_and_text,
    materialize_for_join,
    deduplicate_by_id,
    materialize_and_cleanup,
)
from flagfall.llm.tasks import Columns, iter_chunks, map_partitions, map_texts

_SPANS_SCHEMA = "doc_id bigint, source_id bigint, start int, end int, source_start int, source_end int"
_SPAN_COLUMNS = ("doc_id", "source_id", *Alignment._fields[:4])
_WORD_DTYPE = np.dtype(np.uint32)


@dataclass(frozen=True)
class PassageFinder:
    """Finds passages that also occur in a document with a smaller id, so the first occurrence is always kept.

    Text is split on ASCII whitespace and A-Z is lowercased. Positions are zero-based, end-exclusive word
    offsets. Null and short texts have no passages. Rows are deduplicated by id, keeping the maximum text.
    Rows with a null id have no passages and are never used as a source. Empty input produces an empty
    result.
    """

    min_words: int = 50
    min_identity: float = 0.8
    """Minimum fraction of an alignment's words that must match without edits."""
    seed_words: int = 8
    """Minimizer length in words, and the minimum length for an alignment to count towards a passage."""
    gap_cost: float = 0.1
    max_gap: int = 40
    """Maximum gap, in document words, between consecutive matches in a chain."""

    def alignments(self, documents: DataFrame) -> DataFrame:
        """Return the alignments that make up each duplicate passage.

        ``edits`` is the edit count between words ``start`` to ``end`` of ``doc_id`` and ``source_start`` to
        ``source_end`` of ``source_id``. ``passage_start`` and ``passage_end`` bound the enclosing passage.
        """
        return self._alignments(deduplicate_by_id(select_id_and_text(documents)))

    def cut(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages, including their trailing whitespace, from each document's ``text``.

        Adds ``n_repeated_words``, ``passages`` and ``source_ids`` to record what was removed and its sources.
        Existing columns with those names are overwritten; all other columns are preserved.
        """
        documents = deduplicate_by_id(documents)
        span = struct(
            col("passage_start").alias("start"), col("passage_end").alias("end")
        )
        doc_passages = self._alignments(select_id_and_text(documents)).groupBy("doc_id")
        aggregations = {
            "passages": collect_set(span),
            "source_ids": collect_set("source_id"),
        }
        doc_passages = doc_passages.agg(
            *[sort_array(values).alias(name) for name, values in aggregations.items()]
        )
        joined = left_join_results(documents, col("doc_id"), doc_passages)
        joined = joined.withColumns(
            {name: coalesce(name, array()) for name in aggregations}
        )

        def remove_passages(words: Column) -> Column:
            starts = array_prepend("passages.end", 0)
            ends = array_append("passages.start", size(words))
            segments = zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
            return array_join(flatten(segments), "")

        # Wrap in a single-element array so the text is split once rather than once per passage.
        deduplicated_text = transform(
            array(regexp_extract_all("text", lit(r"\s*+\S++\s*+"), 0)), remove_passages
        )[0]
        n_repeated_words = aggregate(
            "passages",
            lit(0),
            lambda acc, passage: acc + passage["end"] - passage["start"],
        )
        text = when(size("passages") > 0, deduplicated_text).otherwise(col("text"))
        return joined.withColumns(
            {"text": text, "n_repeated_words": n_repeated_words.cast("bigint")}
        )

    @property
    def _short_seed_words(self) -> int:
        """Longest exact match, in words, that every passage must contain regardless of where its edits fall."""
        lengths = range(self.min_words, 2 * self.min_words)
        return max(
            min(
                length // (allowed_edits(length, self.min_identity) + 1)
                for length in lengths
            ),
            1,
        )

    @property
    def _drift(self) -> int:
        """Maximum edits in a passage shorter than ``2 * min_words``. Every longer passage contains such a passage."""
        return allowed_edits(2 * self.min_words - 1, self.min_identity)

    def _alignments(self, texts: DataFrame) -> DataFrame:
        texts = texts.filter(col("doc_id").isNotNull())
        matcher = SeedMatcher.of(texts)
        seed_matches = matcher.of_every_run(self._short_seed_words).union(
            matcher.of_minimizers(self.seed_words)
        )
        chains = materialize_and_cleanup(
            map_partitions(
                _collect_matches_per_document(seed_matches),
                self._chain,
                f"{_SPANS_SCHEMA}, matches binary",
            )
        )

        candidate_ids = chains.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        ).distinct()
        candidate_texts = texts.join(
            materialize_for_join(candidate_ids), "doc_id", "left_semi"
        )
        word_hashes = materialize_and_cleanup(
            map_texts(candidate_texts, _hash_words, "doc_id bigint, words binary")
        )
        pairs = chains.join(word_hashes, "doc_id").withColumn(
            "words", _slice_words("words", "start", "end")
        )
        pairs = pairs.join(word_hashes.toDF("source_id", "source"), "source_id")
        pairs = pairs.withColumn(
            "source", _slice_words("source", "source_start", "source_end")
        )
        alignments = materialize_and_cleanup(
            map_partitions(pairs, self._align, f"{_SPANS_SCHEMA}, edits int")
        )

        # Both copies of an exact duplicate share its seeds, so both documents are already in candidate_texts.
        exact_matches = _collect_matches_per_document(
            replace(matcher, texts=candidate_texts).of_every_run(self.min_words)
        )
        spans = sort_array(collect_set(struct("passage_start", "passage_end"))).alias(
            "passages"
        )
        exact_matches = exact_matches.join(
            self._in_passages(alignments).groupBy("doc_id").agg(spans), "doc_id", "left"
        )
        return self._in_passages(
            alignments.union(
                map_partitions(
                    exact_matches, _find_uncovered_matches, alignments.schema
                )
            )
        )

    def _chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each chain's alignment window in both documents, with its matches relative to those windows."""
        padding = max(REACH, 2 * self.min_words)
        source_padding = padding + self._drift
        for chunk in iter_chunks(batches, "matches"):
            rows = []
            for doc_id, source_id, matches in self._regions(
                merged(from_binary(chunk["matches"], MATCH_DTYPE)[0])
            ):
                for chain in find_chains(matches, self.gap_cost):
                    start = max(chain[0].start - padding, 0)
                    source_start = max(chain[0].source_start - source_padding, 0)
                    relative_matches = (
                        (np.array(chain) - (start, source_start, 0))
                        .astype(np.int32)
                        .tobytes()
                    )
                    end = chain[-1].end + padding
                    source_end = chain[-1].source_end + source_padding
                    rows.append(
                        (
                            doc_id,
                            source_id,
                            start,
                            end,
                            source_start,
                            source_end,
                            relative_matches,
                        )
                    )
            if rows:
                yield dict(zip((*_SPAN_COLUMNS, "matches"), zip(*rows)))

    def _regions(self, matches: np.ndarray) -> Iterator[tuple[int, int, list[Match]]]:
        """Group matches by document and source, starting a new region after any gap larger than ``max_gap``."""
        matches = self._without_lone_phrases(self._without_echoes(matches))
        matches = matches.take(
            np.lexsort([matches[name] for name in ("start", "source_id", "doc_id")])
        )
        pair_ids = np.cumsum(
            is_run_start(matches["doc_id"]) | is_run_start(matches["source_id"])
        )
        region_starts = np.flatnonzero(
            _follows_gap(matches, pair_ids, self.max_gap)
        ).tolist()
        match_rows = np.column_stack(
            [
                matches["start"],
                matches["start"] + matches["diagonal"],
                matches["length"],
            ]
        ).tolist()
        region_keys = matches[["doc_id", "source_id"]][region_starts].tolist()
        for (doc_id, source_id), start, stop in zip(
            region_keys, region_starts, [*region_starts[1:], len(match_rows)]
        ):
            yield doc_id, source_id, [Match(*match) for match in match_rows[start:stop]]

    def _without_echoes(self, matches: np.ndarray) -> np.ndarray:
        """Drop redundant short matches from tandem repeats, which hit the same source position once per period.

        Only the first and last are kept, since the minimizers cover the words between them.
        """
        keys = (
            matches["start"] + matches["diagonal"],
            matches["source_id"],
            matches["doc_id"],
        )
        order = np.lexsort([matches["start"], *keys])
        group_ids = np.cumsum(
            np.logical_or.reduce([is_run_start(key[order]) for key in keys])
        )
        is_repeat_start = _follows_gap(matches.take(order), group_ids, -1)
        keep_mask = matches["length"] >= self.seed_words
        keep_mask[order[is_repeat_start | np.roll(is_repeat_start, -1)]] = True
        return matches.compress(keep_mask)

    def _without_lone_phrases(self, matches: np.ndarray) -> np.ndarray:
        """Drop merged matches shorter than ``seed_words`` with no same-source match at a nearby position and diagonal.

        An edit breaks at most k k-mers, so a real passage shares more than one isolated phrase with its source.
        """
        seed_length = self._short_seed_words
        lengths = range(self.min_words, 2 * self.min_words)
        guaranteed_span = min(
            length - seed_length * allowed_edits(length, self.min_identity)
            for length in lengths
        )
        exceeds_drift = np.diff(matches["diagonal"], prepend=0) > self._drift
        band_ids = np.cumsum(
            is_run_start(matches["doc_id"])
            | is_run_start(matches["source_id"])
            | exceeds_drift
        )
        matches = matches.take(
            np.argsort(band_ids << 32 | matches["start"], kind="stable")
        )
        is_cluster_start = _follows_gap(matches, band_ids, 2 * self.min_words)
        cluster_starts = np.flatnonzero(is_cluster_start)
        source_starts = matches["start"] + matches["diagonal"]
        span_lengths = np.maximum.reduceat(
            source_starts + matches["length"], cluster_starts
        ) - np.minimum.reduceat(source_starts, cluster_starts)
        return matches[
            (span_lengths >= min(self.seed_words, guaranteed_span))[
                np.cumsum(is_cluster_start) - 1
            ]
        ]

    def _align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "words"):
            rows = []
            for pair in chunk.to_pylist():
                chain = [
                    Match(*match)
                    for match in np.frombuffer(pair["matches"], np.int32)
                    .reshape(-1, 3)
                    .tolist()
                ]
                words = np.frombuffer(pair["words"], _WORD_DTYPE)
                source_words = np.frombuffer(pair["source"], _WORD_DTYPE)
                offsets = (
                    pair["start"],
                    pair["start"],
                    pair["source_start"],
                    pair["source_start"],
                    0,
                )
                for alignment in self._parts(chain, words, source_words):
                    rows.append(
                        (
                            pair["doc_id"],
                            pair["source_id"],
                            *map(sum, zip(alignment, offsets)),
                        )
                    )
            if rows:
                yield dict(zip((*_SPAN_COLUMNS, "edits"), zip(*rows)))

    def _parts(
        self, chain: list[Match], words: np.ndarray, source_words: np.ndarray
    ) -> Iterator[Alignment]:
        """Yield a chain's alignments. Dense edits end an alignment early, so check short ones for an enclosing passage."""
        for alignment in align(chain, words, source_words, self.min_identity):
            if alignment.end - alignment.start < self.min_words:
                anchors = (
                    match
                    for match in chain
                    if alignment.start <= match.start < alignment.end
                )
                passages = (
                    find_passage_through_match(
                        match, words, source_words, self.min_words, self.min_identity
                    )
                    for match in anchors
                )
                alignment = next(filter(None, passages), alignment)
            if alignment.end - alignment.start >= min(self.seed_words, self.min_words):
                yield alignment

    def _in_passages(self, alignments: DataFrame) -> DataFrame:
        """Group overlapping alignments into passages and keep those whose passage spans at least ``min_words``."""
        doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = (
            alignments.repartition("doc_id")
            .distinct()
            .withColumn("opens", col("start") >= prev_max_end)
        )
        numbered = flagged.withColumn("passage", count_if("opens").over(doc_window))
        passage_window = Window.partitionBy("doc_id", "passage")
        start = F.min("start").over(passage_window)
        end = F.max("end").over(passage_window)
        with_bounds = numbered.withColumns({"passage_start": start, "passage_end": end})
        return with_bounds.filter(
            col("passage_end") - col("passage_start") >= self.min_words
        ).drop("opens", "passage")


def _collect_matches_per_document(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id").agg(listagg("matches").alias("matches"))


def _find_uncovered_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the ``matches`` not contained in any of their document's ``passages`` as zero-edit alignments."""
    for batch in batches:
        matches, offsets = from_binary(batch["matches"], MATCH_DTYPE)
        match_starts = (parent_indices(np.diff(offsets)) << 32) + matches["start"]
        row_offsets = (
            parent_indices(batch["passages"].value_lengths().fill_null(0).to_numpy())
            << 32
        )
        passage_starts, passage_ends = (
            row_offsets + field.to_numpy()
            for field in batch["passages"].flatten().flatten()
        )
        covered_ends = np.append(0, passage_ends)[
            np.searchsorted(passage_starts, match_starts, "right")
        ]
        uncovered = merged(
            matches.compress(match_starts + matches["length"] > covered_ends)
        )
        start = uncovered["start"]
        source_start = uncovered["start"] + uncovered["diagonal"]
        length = uncovered["length"]
        spans = (
            uncovered["doc_id"],
            uncovered["source_id"],
            start,
            start + length,
            source_start,
            source_start + length,
        )
        yield {
            **dict(zip(_SPAN_COLUMNS, map(np.copy, spans))),
            "edits": np.zeros(len(uncovered), np.int32),
        }


def _follows_gap(
    matches: np.ndarray, group_ids: np.ndarray, max_gap: int
) -> np.ndarray:
    """Flag matches that start a group or begin more than ``max_gap`` words after all previous matches end.

    ``matches`` must be sorted by group and start.
    """
    starts = (group_ids << 32) + matches["start"]
    return (
        starts - np.append(0, np.maximum.accumulate(starts + matches["length"]))[:-1]
        > max_gap
    )


def _hash_words(chunk: pa.RecordBatch) -> Columns:
    words = Words.split(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "words": to_binary_array(words.hashes.astype(_WORD_DTYPE), words.offsets),
    }


def _slice_words(words_col: str, start_col: str, end_col: str) -> Column:
    return col(words_col).substr(
        _WORD_DTYPE.itemsize * col(start_col) + 1,
        _WORD_DTYPE.itemsize * (col(end_col) - col(start_col)),
    )
