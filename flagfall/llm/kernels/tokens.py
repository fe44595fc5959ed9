"""Text tokenization with a word-level cache, so that each distinct word is tokenized only once.

Most tokenizers never merge across a word boundary, so a text's token ids are the concatenation of its
words' ids. Looking words up in the cache is several times faster than tokenizing them again.

Cache misses are tokenized in batches. Much of that cost is mapping ids back to words. Byte-level
tokenizers avoid it, because word boundaries can be recovered from the byte lengths of the tokens.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from flagfall.llm.kernels.arrays import (
    count_per_list,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)
from flagfall.llm.kernels.words import hash_spans, in_range, is_space

_TABLE_BITS = 21
_MAX_ENTRIES = 3 << _TABLE_BITS - 2
_MAX_POOL = 1 << 23
_PIECES_PER_LOOKUP = 1 << 17
_PIECES_PER_CALL = 512

# Covers every kind of boundary where a text is split or must not be: whitespace runs, contractions,
# punctuation, digits, accents, and non-ASCII whitespace.
_PROBE_TEXT = "It's  one, two.\n\nThree 45\t(of the) end... e\u0301 \u00a0  x\u3000  y, a.b,'s \r\n 漢字 . "


class WordCachingTokenizer:
    """A tokenizer that caches the token ids of text pieces in a bounded hash table."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = token_id_dtype(self._tokenizer.get_vocab_size())
        self._token_sizes = _token_sizes(self._tokenizer)
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._splits_at_words = np.array_equal(
            self._encode_by_piece(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, and per-text offsets. Nulls are treated as empty."""
        ids, offsets = (
            self._encode_by_piece(texts)
            if self._splits_at_words
            else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.array([token for tokens in encoded for token in tokens], self.dtype)
        return ids, lengths_to_offsets(
            np.array([len(tokens) for tokens in encoded], np.int64)
        )

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = from_binary(texts, np.uint8)
        bounds = _find_piece_boundaries(data, byte_offsets)
        ids = [np.zeros(0, self.dtype)]
        counts = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(bounds) - 1, _PIECES_PER_LOOKUP):
            entries = self._entries_of(
                data, bounds[batch_start : batch_start + _PIECES_PER_LOOKUP + 1]
            )
            counts.append(entries & 0xFFFFFFFF)
            ids.append(self._pool.take(concat_ranges(entries >> 32, counts[-1])))
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts))[
                np.searchsorted(bounds, byte_offsets)
            ],
        )

    def _forget(self) -> None:
        self._keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        self._entries = np.full(1 << _TABLE_BITS, -1, np.int64)
        self._pool = np.zeros(_MAX_POOL, self.dtype)
        self._entry_count = self._pool_used = 0

    def _entries_of(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each piece's pool offset (high 32 bits) and token count (low 32 bits), tokenizing cache misses."""
        if self._entry_count > _MAX_ENTRIES or self._pool_used > _MAX_POOL:
            self._forget()
        data = data[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        slots = self._claim_slots(
            hash_spans(data, bounds[:-1], np.diff(bounds)) | np.uint64(1)
        )
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries < 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        starts = bounds[misses[first_indices]]
        ends = bounds[misses[first_indices] + 1]
        joinable = (
            is_space(data[starts])
            & _is_word_end(data)[ends - 1]
            & (self._token_sizes is not None)
        )
        for tokenize, mask in (
            (self._tokenize_joined, joinable),
            (self._tokenize_apart, ~joinable),
        ):
            pieces = np.flatnonzero(mask)
            for batch_start in range(0, len(pieces), _PIECES_PER_CALL):
                batch = pieces[batch_start : batch_start + _PIECES_PER_CALL]
                self._learn(
                    new_slots[batch], *tokenize(data, starts[batch], ends[batch])
                )
        entries[misses] = self._entries[slots[misses]]
        return entries

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, inserting missing keys into free slots."""
        slots = (keys >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
        return slots

    def _tokenize_apart(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize arbitrary pieces separately, returning the concatenated ids and per-piece token counts."""
        buffer = memoryview(data)
        pieces = [
            str(buffer[start:end], "utf-8")
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return np.array(encoding.ids, self.dtype), counts

    def _tokenize_joined(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pieces as one string, returning the concatenated ids and per-piece token counts.

        Each piece must start with whitespace and end with non-whitespace, so that no token spans two pieces.
        """
        text = data[concat_ranges(starts, ends - starts)].tobytes().decode()
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.dtype,
        )
        return ids, count_per_list(
            lengths_to_offsets(self._token_sizes.take(ids)),
            lengths_to_offsets(ends - starts),
        )

    def _learn(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        starts = self._pool_used + lengths_to_offsets(counts)
        if starts[-1] > len(self._pool):
            self._pool = np.resize(self._pool, 2 * starts[-1])
        self._pool[starts[0] : starts[-1]] = ids
        self._entries[slots] = starts[:-1] << 32 | counts
        self._entry_count += len(slots)
        self._pool_used = starts[-1]


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> WordCachingTokenizer:
    """Return the worker process's shared tokenizer, so that its cache is reused across tasks."""
    return WordCachingTokenizer(definition)


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if tokenization is not guaranteed to be lossless."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or any(
            getattr(model, affix, True)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(tokenizer.token_to_id(byte) is None for byte in pre_tokenizer.alphabet())
        or any(
            token.lstrip or token.rstrip or not token.content.isascii()
            for token in added_tokens.values()
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int32
    )


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes after which whitespace is guaranteed to start a new whitespace run."""
    is_end = data > ord(" ")
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes, and whitespace runs must not be split.
    is_end[1:] &= data[:-1] != 0xC2
    is_end[2:] &= ~in_range(data[:-2], "\xe1", "\xe3")
    return is_end


def _find_piece_boundaries(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return the split offsets: text boundaries, starts of whitespace runs, and commas and full stops after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & _is_word_end(data)[:-1]
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & in_range(
        data[:-1], "a", "z"
    )
    is_boundary[byte_offsets] = True
    return np.flatnonzero(is_boundary)
