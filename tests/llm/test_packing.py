import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flagfall.llm import plans
from flagfall.llm.kernels import bm25
from flagfall.llm.packing import TERM_BUCKETS, CorpusStatistics, RetrievalPacker
from flagfall.llm.tokenizing import Encoder
from tests.llm import corpus
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_random_words,
    make_sentence,
)


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder.load(spark, "byte_bpe_50k.json", end_id=0)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def get_sequence_lengths(segments) -> list[int]:
    """Return the length of each packed sequence, asserting that its segments are contiguous."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert [segment.offset for segment in sequence] == [
            0,
            *accumulate(segment.length for segment in sequence[:-1]),
        ]
    return [
        sum(segment.length for segment in sequence) for sequence in sequences.values()
    ]


def make_topical_texts(n_topics: int, count: int) -> list[str]:
    rng = random.Random(2)
    vocabularies = [
        [*make_random_words(topic, 25), "the", "of"] for topic in range(n_topics)
    ]
    return [
        " ".join(rng.choices(vocabularies[i % n_topics], k=rng.randint(10, 40)))
        for i in range(count)
    ]


def test_plan_packs_every_token_once_into_full_sequences(spark, small_dir, ids_of):
    segments = plans.packed_sequences(spark, small_dir).orderBy("start").collect()
    expected = {
        doc_id: ids_of(text) for doc_id, text in corpus.read_texts(small_dir).items()
    }
    token_counts = Counter()
    for segment in segments:
        token_ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            token_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start : segment.start + segment.length], "<u4")
        )
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert set(sorted(get_sequence_lengths(segments))[1:]) == {1024}


def test_neighbours_are_ranked_by_bm25_score(spark):
    texts = make_topical_texts(3, 30)
    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = sum(freqs.total() for freqs in term_freqs) / len(texts)

    def compute_bm25_score(doc_id: int) -> float:
        total = 0
        for term in term_freqs[0]:
            doc_freq = sum(term in freqs for freqs in term_freqs)
            term_freq = term_freqs[doc_id][term]
            length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_id].total() / mean_length)
            total += (
                math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
                * term_freq
                * 2.2
                / (term_freq + length_norm)
            )
        return total

    statistics = CorpusStatistics.of(documents(spark, enumerate(texts)))
    terms, counts, offsets = bm25.term_counts(pa.array(texts))
    index = bm25.InvertedIndex(
        terms,
        counts,
        offsets,
        statistics.idf[terms % TERM_BUCKETS],
        statistics.mean_length,
    )
    index.use(0)
    index.use(3)
    actual = dict(index.neighbours(0, query_terms=100))
    expected = {
        doc_id: compute_bm25_score(doc_id)
        for doc_id in range(30)
        if doc_id not in (0, 3) and compute_bm25_score(doc_id)
    }
    assert actual == pytest.approx(expected, rel=1e-5)
    assert list(actual.values()) == sorted(actual.values(), reverse=True)


def test_groups_documents_by_topic_regardless_of_partitioning(spark, encoder):
    docs_df = documents(spark, enumerate(make_topical_texts(6, 120)))
    packer = RetrievalPacker(encoder, window=512)
    packed_df = packer.pack(docs_df)
    topics = [
        segment.doc_id % 6
        for segment in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(topics)) <= 8
    assert collect_row_counts(
        packer.pack(docs_df.repartition(7)), "*"
    ) == collect_row_counts(packed_df, "*")


def test_packs_all_edge_case_rows_across_shards(spark, encoder, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "?!"),
        (4, make_sentence("long", 60_000)),
        (5, "naïve 😀"),
        (5, "other"),
    ]
    rows += [(6, "the very same text")] * 40
    packer = RetrievalPacker(encoder, window=64, shard_bytes=100_000)
    packed_df = packer.pack(corpus.with_clashing_columns(documents(spark, rows), "ids"))
    segments = packed_df.orderBy("sequence_id", "offset").collect()
    unpacked_docs = []
    for segment in segments:
        if segment.start == 0:
            unpacked_docs.append((segment.doc_id, []))
        unpacked_docs[-1][1].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = Counter((doc_id, ids_of(text)) for doc_id, text in rows)
    assert (
        Counter((doc_id, tuple(token_ids)) for doc_id, token_ids in unpacked_docs)
        == expected
    )
    assert max(get_sequence_lengths(segments)) == 64


def test_empty_input_returns_no_segments(spark, encoder):
    assert RetrievalPacker(encoder).pack(documents(spark, [])).isEmpty()
