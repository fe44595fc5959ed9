"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Convert each text to a set of word shingles with a MinHash signature, and deduplicate identical sets.
2. Split the sets recursively in independent trees, using MinHash tokens selected at each node. Small nodes
   are compared pairwise by signature. A large node that splitting no longer shrinks enough is treated as
   a single group of near-duplicate candidates.
3. Merge the connected candidates into *clusters* and verify their edges on the full shingle sets. Each
   text is therefore shuffled once for its cluster, not once per node or pair.
4. Compute the connected components of the verified edges to get the duplicate groups.

Comparisons return a spanning forest, never all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flagfall.llm.components import connected_components
from flagfall.llm.kernels import shingles
from flagfall.llm.kernels.arrays import (
    to_binary_array,
    from_binary,
    lengths_to_offsets,
    parent_indices,
)
from flagfall.llm.tables import (
    select_id_and_text,
    materialize_for_join,
    deduplicate_by_id,
    materialize_and_cleanup,
    anti_join,
)
from flagfall.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_partitions,
    map_texts,
    release_memory,
)

LEVELS_PER_SHUFFLE = 4


@dataclass(frozen=True)
class ChosenPathJoin:
    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity for two documents to match."""
    recall: float = 0.99
    """Probability that a pair exactly at the threshold still shares a node at ``recall_depth``.

    Most pairs reach a small node within four levels, where the false negative rate is below 0.1%.
    """
    recall_depth: int = 12
    leaf_size: int = 128
    block_documents: int = 512
    block_shingles: int = 1 << 19
    """Together with ``block_documents``, the approximate block size for each side of an exact comparison."""
    seed: int = 1

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

        Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
        produces a single shingle; a null or blank text produces none and never matches. Rows are
        deduplicated by id, keeping the text that sorts last. Rows with a null id never match and are
        always kept. Other columns are ignored, and empty input produces an empty result.
        """
        return self._groups(deduplicate_by_id(select_id_and_text(documents)))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the documents that ``groups`` marks as ``kept``, preserving all columns."""
        documents = deduplicate_by_id(documents)
        duplicates = self._groups(select_id_and_text(documents)).filter(~col("kept"))
        return anti_join(documents, col("doc_id"), duplicates.select("doc_id"))

    def _groups(self, texts: DataFrame) -> DataFrame:
        schema = (
            "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
        )
        sketches = materialize_and_cleanup(map_texts(texts, self._sketch, schema))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = materialize_and_cleanup(
            valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

        nodes = self._final_nodes(distinct_sets)
        dense_nodes = nodes.filter(col("size") > self.leaf_size)
        candidate_edges = self._compare_leaves(
            nodes.filter(col("size") <= self.leaf_size), distinct_sets
        )
        clusters = connected_components(
            candidate_edges.union(dense_nodes.select("doc_id", "first_id"))
        )
        components = connected_components(
            self._confirm(self._members(clusters, distinct_sets, dense_nodes), texts)
        )

        set_ids = distinct_sets.select("fingerprint", col("doc_id").alias("set_id"))
        assignments = sketches.join(set_ids, "fingerprint", "left").join(
            components.toDF("set_id", "root"), "set_id", "left"
        )
        component_id = when(
            col("doc_id").isNotNull(), coalesce("root", "set_id", "doc_id")
        )
        is_canonical = col("doc_id").eqNullSafe(component_id)
        return assignments.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        )

    def _sketch(self, chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = shingles.build_shingle_sets(chunk["text"], self.shingle_words)
        set_sizes = np.diff(offsets)
        starts = offsets[:-1][set_sizes > 0]
        sketch_offsets = lengths_to_offsets(set_sizes > 0)
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": set_sizes,
            "fingerprint": to_binary_array(
                shingles.compute_fingerprints(hashes, starts).ravel(),
                2 * sketch_offsets,
            ),
            "signature": to_binary_array(
                shingles.compute_minhash_signatures(hashes, starts).ravel(),
                shingles.SIGNATURE_SIZE * sketch_offsets,
            ),
        }

    def _final_nodes(self, distinct_sets: DataFrame) -> DataFrame:
        """Return the members of each terminal node with at least two sets, plus the node's size and smallest id.

        A node is split further only if it has shrunk faster than sets at the threshold would separate, so
        the number of shuffles is logarithmic in the size of the largest node.
        """
        tree_ids = sequence(
            lit(1),
            lit(
                shingles.num_trees_for_recall(
                    self.threshold, self.recall, self.recall_depth
                )
            ),
        )
        null_size = lit(None).cast("bigint").alias("size")
        roots = transform(
            tree_ids,
            lambda tree_id: struct(
                xxhash64(tree_id, lit(self.seed)).alias("node"), null_size
            ),
        )
        stopped_shrinking = coalesce(
            col("size") >= col("parent_size") * self.threshold**LEVELS_PER_SHUFFLE,
            lit(False),
        )
        is_terminal = (col("size") <= self.leaf_size) | stopped_shrinking

        frontier = distinct_sets.select("doc_id", "signature", roots.alias("nodes"))
        terminal_nodes = []
        while True:
            assignments = materialize_and_cleanup(
                map_partitions(
                    frontier,
                    self._descend,
                    "doc_id bigint, node bigint, parent_size bigint",
                )
            )
            node_sizes = assignments.groupBy("node").agg(
                count("*").alias("size"), F.min("doc_id").alias("first_id")
            )
            shared_nodes = materialize_and_cleanup(
                assignments.join(
                    materialize_for_join(node_sizes.filter("size > 1")), "node"
                )
            )
            terminal_nodes.append(shared_nodes.filter(is_terminal))
            if shared_nodes.filter(~is_terminal).isEmpty():
                return reduce(DataFrame.union, terminal_nodes)
            active_nodes = collect_list(struct("node", "size")).alias("nodes")
            active_documents = (
                shared_nodes.filter(~is_terminal).groupBy("doc_id").agg(active_nodes)
            )
            frontier = active_documents.join(
                distinct_sets.select("doc_id", "signature"), "doc_id"
            )

    def _descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parents, parent_sizes = batch["nodes"].flatten().flatten()
            row_indices = parent_indices(batch["nodes"].value_lengths().to_numpy())
            parents = parents.to_numpy().view(np.uint64)
            signatures = _decode_signatures(batch["signature"])
            nodes, source_indices = shingles.descend_trees(
                parents, row_indices, signatures, self.threshold, LEVELS_PER_SHUFFLE
            )
            doc_ids = batch["doc_id"].take(row_indices[source_indices])
            yield {
                "doc_id": doc_ids,
                "node": nodes.view(np.int64),
                "parent_size": parent_sizes.take(source_indices),
            }

    def _compare_leaves(self, leaves: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return a spanning forest of the pairs with similar signatures in each leaf. Identical leaves are compared once."""

        def compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                doc_ids, signatures = batch["members"].flatten().flatten()
                bounds = lengths_to_offsets(
                    batch["members"].value_lengths().to_numpy()
                )[1:-1]
                roots = [
                    shingles.min_reachable_ids(
                        member_ids,
                        shingles.similar_signatures(member_signatures, self.threshold),
                    )
                    for member_ids, member_signatures in zip(
                        np.split(doc_ids.to_numpy(), bounds),
                        np.split(_decode_signatures(signatures), bounds),
                    )
                ]
                yield {"doc_id": doc_ids, "root": np.concatenate(roots)}

        ids_by_leaf = leaves.groupBy("node").agg(
            sort_array(collect_list("doc_id")).alias("ids")
        )
        distinct_leaves = ids_by_leaf.groupBy("ids").agg(F.min("node").alias("node"))
        members = distinct_leaves.select("node", explode("ids").alias("doc_id")).join(
            distinct_sets, "doc_id"
        )
        members_by_leaf = members.groupBy("node").agg(
            collect_list(struct("doc_id", "signature")).alias("members")
        )
        return map_partitions(
            members_by_leaf.select("members"),
            compare_signatures,
            "doc_id bigint, root bigint",
        )

    @staticmethod
    def _members(
        clusters: DataFrame, distinct_sets: DataFrame, dense_nodes: DataFrame
    ) -> DataFrame:
        """Return each candidate's cluster, shingle count and ``centrality`` (the total size of its dense nodes)."""
        members = clusters.union(clusters.select("root", "root").distinct()).toDF(
            "doc_id", "cluster"
        )
        centrality = dense_nodes.groupBy("doc_id").agg(
            F.sum("size").alias("centrality")
        )
        return members.join(
            distinct_sets.select("doc_id", "n_shingles"), "doc_id"
        ).join(centrality, "doc_id", "left")

    def _confirm(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify each cluster's candidates on their full shingle sets and return a spanning forest of the matches.

        Large clusters are hash-partitioned into blocks, and the most central member (the pivot) is replicated
        to every block. Members connected to the pivot within their block need no further comparison, so a
        group of near-duplicates takes linear work. Only the remaining members are compared across blocks.
        """
        members = materialize_and_cleanup(
            texts.join(materialize_for_join(members), "doc_id")
        )
        pivot = F.max(struct("centrality", "doc_id"))["doc_id"].alias("pivot")
        members = members.join(
            materialize_for_join(
                members.groupBy("cluster").agg(self._block_count("blocks"), pivot)
            ),
            "cluster",
        )
        block_ids = when(
            col("doc_id") == col("pivot"), _all_blocks("blocks")
        ).otherwise(array(_assigned_block("blocks")))
        edges = materialize_and_cleanup(
            self._compare_blocks(
                members.withColumn("block", explode(block_ids)), "block"
            )
        )

        unresolved_ids = edges.filter(~col("settled")).select("doc_id")
        if not unresolved_ids.isEmpty():
            edges = edges.union(
                self._compare_across_blocks(
                    members.filter(col("blocks") > 1), unresolved_ids
                )
            )
        return edges.select("doc_id", "root")

    def _compare_across_blocks(
        self, members: DataFrame, unresolved_ids: DataFrame
    ) -> DataFrame:
        """Compare the unresolved members of each large cluster with all other members, one block pair at a time.

        Shingles unique to a member put an upper bound on its similarity to any other. Members whose bound is
        below the threshold are pruned, such as pages that share a template and little else.
        """
        shingle_counts = map_texts(
            members.select("doc_id", "text"),
            self._holders,
            "shingle bigint, doc_id bigint, n bigint",
        )
        unique_shingles = (
            shingle_counts.groupBy("shingle")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n").alias("n"))
            .filter("n = 1")
        )
        unique_counts = materialize_for_join(
            unique_shingles.groupBy("doc_id").agg(count("*").alias("own"))
        )
        members = members.join(unique_counts, "doc_id", "left").fillna({"own": 0})
        members = members.join(
            materialize_for_join(
                members.groupBy("cluster").agg(F.min("own").alias("least_own"))
            ),
            "cluster",
        )
        similarity_upper_bound = (col("n_shingles") - col("own")) / (
            col("n_shingles") + col("least_own")
        )
        candidates = members.filter(similarity_upper_bound >= self.threshold - 1e-9)
        probes = candidates.join(materialize_for_join(unresolved_ids), "doc_id")

        probe_block_counts = materialize_for_join(
            probes.groupBy("cluster").agg(self._block_count("sides"))
        )
        candidates = candidates.join(probe_block_counts, "cluster").withColumns(
            {"block": _assigned_block("blocks"), "side": explode(_all_blocks("sides"))}
        )
        probes = probes.join(probe_block_counts, "cluster").withColumns(
            {"side": _assigned_block("sides"), "block": explode(_all_blocks("blocks"))}
        )
        return self._compare_blocks(candidates.unionByName(probes), "block", "side")

    def _holders(self, chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = shingles.build_shingle_sets(chunk["text"], self.shingle_words)
        distinct_hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        doc_ids = chunk["doc_id"].take(parent_indices(np.diff(offsets))[first_indices])
        return {
            "shingle": distinct_hashes.view(np.int64),
            "doc_id": doc_ids,
            "n": counts,
        }

    def _block_count(self, alias: str) -> Column:
        n_blocks = greatest(
            count("*") / self.block_documents, F.sum("n_shingles") / self.block_shingles
        )
        return ceil(n_blocks).alias(alias)

    def _compare_blocks(self, members: DataFrame, *block_keys: str) -> DataFrame:
        def compare_shingle_sets(block: pa.Table) -> pa.Table:
            doc_ids = block["doc_id"].to_numpy()
            shingle_sets = shingles.build_shingle_sets(
                block["text"].combine_chunks(), self.shingle_words
            )
            roots = shingles.min_reachable_ids(
                doc_ids, shingles.similar_sets(*shingle_sets, self.threshold)
            )
            is_resolved = (
                roots == roots[np.argmax(doc_ids == block["pivot"][0].as_py())]
            ) | (block["blocks"][0].as_py() == 1)
            if block.nbytes > CHUNK_BYTES:
                release_memory()
            return pa.table({"doc_id": doc_ids, "root": roots, "settled": is_resolved})

        grouped = members.select(
            "cluster", *block_keys, "blocks", "pivot", "doc_id", "text"
        ).groupBy("cluster", *block_keys)
        return grouped.applyInArrow(
            compare_shingle_sets, "doc_id bigint, root bigint, settled boolean"
        )


def _assigned_block(count_column: str) -> Column:
    return pmod(xxhash64("doc_id"), count_column)


def _all_blocks(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return from_binary(signatures, np.uint16)[0].reshape(-1, shingles.SIGNATURE_SIZE)
