import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from flagfall.llm import plans
from flagfall.llm.kernels import tokens
from flagfall.llm.kernels.elias_fano import EliasFano
from flagfall.llm.token_store import TokenShard, read_tokens, write_tokens
from flagfall.llm.tokenizing import Encoder
from tests.llm import corpus
from tests.llm.corpus import documents, make_sentence

EDGE_CASE_FRAGMENTS = [
    *"aB7.,' \n\t\r\x1c\x85\xa0é\u0301\u2003\u3000İΣ漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("word_bpe_49k.json"))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder.load(spark, "word_bpe_49k.json", end_id=1)


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=40),
    st.integers(1, 30),
    st.data(),
)
@settings(deadline=None)
def test_elias_fano_selects_any_range_after_round_trip(values, repeats, data):
    values = sorted(values * repeats)
    encoded, _ = EliasFano.read(
        b"xyz" + EliasFano.encode(np.array(values, np.uint64)).to_bytes(), 3
    )
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert 8 * len(EliasFano.encode(values).to_bytes()) / len(values) < 2.2 + np.log2(
        1000
    )
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_ENTRIES", 500)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    caching_tokenizer = tokens.WordCachingTokenizer(read_tokenizer_definition(name))

    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
            | st.text()
            | st.none(),
            max_size=8,
        )
    )
    @settings(max_examples=400, deadline=None)
    def assert_matches_reference(texts):
        ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()), 0)
        expected = [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]
        ] == expected

    assert_matches_reference()


def test_position_dependent_tokenizer_falls_back_to_full_text():
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = tokens.WordCachingTokenizer(json.dumps(definition)).encode(
        pa.array(["one, two\nthree"]), 0
    )
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(definition)).encode("one, two\nthree").ids
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda definition: None,
        lambda definition: definition.update(normalizer={"type": "NFKC"}),
        lambda definition: definition["model"]["vocab"].pop("\u0101"),
    ],
    ids=["spells every byte", "normalizes", "lacks a byte"],
)
def test_newly_cached_words_encode_correctly_when_reordered(change):
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    change(definition)
    reference_tokenizer = Tokenizer.from_str(json.dumps(definition))
    caching_tokenizer = tokens.WordCachingTokenizer(json.dumps(definition))
    words = [
        *corpus.make_random_words("new", 1500),
        "o\ufb03ce",
        "a\x01b",
        "слово",
        "x<|endoftext|>y",
        "😀",
    ]
    for text in (" ".join(words), " ".join(sorted(words))):
        ids, _ = caching_tokenizer.encode(pa.array([text]), 0)
        assert (
            ids[:-1].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_stored_tokens_plan_matches_reference_tokenizer(spark, small_dir):
    texts = dict(sorted(corpus.read_texts(small_dir).items()))
    expected, start = [], 0
    for doc_id, ids in zip(texts, expected_token_ids(texts.values())):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, plans.stored_tokens(spark, small_dir).collect())) == expected
    )


def test_edge_case_rows_round_trip_across_shards(spark, encoder, tmp_path):
    rows = [(None, "no id"), (-(2**63), None), (0, ""), (4, "twice"), (4, "twice")]
    rows += [(10 + i, "long words, " * 50_000) for i in range(8)] + [
        (2**63 - 1, "naïve 😀")
    ]
    store_dir = str(tmp_path / "token store")
    df = corpus.with_clashing_columns(documents(spark, rows[::-1]))
    manifest_df = write_tokens(df, store_dir, encoder, shard_tokens=1000)
    actual = read_tokens(spark, store_dir).orderBy("start").collect()
    expected = expected_token_ids(text for _, text in rows)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected

    shards = manifest_df.orderBy("shard_no").collect()
    assert len(shards) > 4
    all_token_ids = np.concatenate(
        [np.fromfile(f"{store_dir}/{shard.name}.ids", "<u2") for shard in shards]
    )
    assert [
        all_token_ids[row.start : row.start + row.n_tokens].tolist() for row in actual
    ] == expected
    last_shard = TokenShard(store_dir, shards[-1].name)
    assert (
        last_shard.read(len(last_shard) - 1, len(last_shard))[2].tolist()
        == expected[-1]
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), store_dir, encoder)


def test_write_task_retry_does_not_corrupt_store(spark, encoder, tmp_path):
    class FailOnceEncoder(Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")
            return super().encode(texts)

    texts = [make_sentence(seed, 20) for seed in range(12)]
    write_tokens(
        documents(spark, enumerate(texts)),
        str(tmp_path),
        FailOnceEncoder(encoder.definition, 1, encoder.dtype),
    )
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in actual
    ] == expected_token_ids(texts)


def test_empty_input_produces_empty_store(spark, encoder, tmp_path):
    assert write_tokens(documents(spark, []), str(tmp_path), encoder).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()
