"""Word-level cache for byte-level BPE, to avoid tokenizing the same word repeatedly.

The pre-tokenizer always splits at a space or newline followed by a visible character, and at punctuation that
follows a letter. BPE never merges across these splits, so a text's token IDs are the concatenated IDs of its words.
"""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplake.llm.batches import (
    binary_array,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    list_array,
    mix_hashes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes that can start a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
SPACE, VISIBLE, LETTER, SIGN = 1, 2, 4, 8
MAX_CACHE_BYTES = 32 << 20
TEXT_BYTES_PER_BATCH = 10 << 20


def read_tokenizer(path: str | None) -> str:
    """Read a `tokenizers` JSON file as a string, defaulting to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether this is a plain byte-level BPE tokenizer, whose tokens decode to exactly the input bytes."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a placeholder from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def get_token_bytes(config: dict) -> list[bytes]:
    """Return the decoded bytes for each token ID of a byte-level tokenizer. Unused IDs map to empty bytes."""
    char_to_byte = {
        ord(symbol): byte for byte, symbol in enumerate(build_byte_alphabet())
    }
    vocabulary = config["model"]["vocab"]
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1", "ignore")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


class WordCache:
    """Text encoder that caches token IDs per word and calls `encode_words` only on cache misses."""

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.ListArray],
        added_tokens: Iterable[str],
    ):
        self._encode_words = encode_words
        added_token_bytes = [token.encode() for token in added_tokens]
        byte_flags = np.full(256, VISIBLE, np.uint8)
        # Whitespace before an added token remains a single pre-token, so it must not be split.
        byte_flags[
            [*WHITESPACE_LEAD_BYTES, *(token[0] for token in added_token_bytes)]
        ] = 0
        byte_flags[list(b" \n")] |= SPACE
        byte_flags[list(string.ascii_letters.encode())] |= LETTER
        byte_flags[
            list(set(string.punctuation.encode()).difference(*added_token_bytes))
        ] |= SIGN
        self._roles = byte_flags.tobytes()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Nulls are treated as empty strings."""
        data, offsets = flatten_bytes(texts)
        is_split = self.safe_cuts(data, offsets)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = binary_array(data, split_points).dictionary_encode()
        token_ids, word_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return list_array(
            token_ids, word_offsets[np.searchsorted(split_points, offsets)]
        )

    def safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions that are guaranteed to be token boundaries."""
        byte_flags = np.frombuffer(
            data.tobytes().translate(self._roles) + b"\0", np.uint8
        )
        is_split = np.zeros(len(byte_flags), bool)
        is_split[:-1] = (byte_flags[:-1] & SPACE > 0) & (byte_flags[1:] & VISIBLE > 0)
        is_split[offsets[1:] - 1] = False
        is_split[1:] |= (byte_flags[:-1] & LETTER > 0) & (byte_flags[1:] & SIGN > 0)
        return is_split

    def _ids_of(self, distinct: pa.BinaryArray) -> pa.ListArray:
        """Look up token IDs by binary search on word hashes, verify hits by exact comparison, and cache any misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        hashes = _fingerprint_words(distinct)
        order = np.argsort(hashes)
        cache_idx = np.empty(len(distinct), np.int32)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_idx[order] = self._places.take(slots, mode="clip")
        is_miss = pc.not_equal(self._words.take(cache_idx), distinct).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            cache_idx[is_miss] = len(self._words) + np.arange(is_miss.sum())
            new_words = distinct.filter(is_miss)
            miss_idx = order[is_miss[order]]
            new_slots = slots[is_miss[order]]
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(self._hashes, new_slots, hashes[miss_idx])
            self._places = np.insert(self._places, new_slots, cache_idx[miss_idx])
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        """Reset the cache so it holds only the empty word."""
        self._words, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int32)


def _fingerprint_words(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. A collision only causes a word to be re-encoded."""
    data, offsets = flatten_bytes(words)
    windows = sliding_uint64(data)
    lengths = np.diff(offsets)
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix, suffix = (
        windows[starts] << unused_bits
        for starts in (offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 8))
    )
    return mix_hashes(mix_hashes(prefix) + lengths.astype(np.uint64)) + suffix
