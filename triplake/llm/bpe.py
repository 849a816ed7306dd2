"""Linear-time byte-pair encoding (BPE) using backtracking instead of merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: encoding
just that pair's bytes yields the same two tokens. The encoder takes the longest match at each position, found
in one Aho-Corasick pass, tries shorter matches while the pair is incompatible, and backtracks when none is
compatible. Only one compatible sequence ends at any position, so no position is reached twice.
"""

import json
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from triplake.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_lists,
    list_array,
    concat_ranges,
    slice_by_size,
    value_sizes,
)
from triplake.llm.frames import cache_per_worker, with_computed_columns
from triplake.llm.word_cache import (
    WordCache,
    build_byte_alphabet,
    read_tokenizer,
    is_plain_byte_level_bpe,
    get_token_bytes,
)

# Byte-level BPE merges only within these pre-tokens: contractions, letters, numbers, symbols and whitespace.
PRE_TOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_CACHED_PAIRS = 1 << 18
TEXT_BYTES_AT_ONCE, IDS_AT_ONCE = 3 << 20, 1 << 16
NO_TOKEN = -1


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize `text` into an `ids` column using a byte-level BPE file from the `tokenizers` library.

    The IDs match the library's output without special tokens, truncation or padding. As in the library, text
    matching an added token is encoded as that token. Null and empty texts produce an empty list. Each row is
    encoded independently, regardless of its other columns and without a shuffle. Any existing `ids` is replaced.
    """
    encode_texts = _make_text_encoder(docs.sparkSession, _definition(tokenizer_path))
    return with_computed_columns(
        docs,
        F.col("text"),
        lambda texts: [encode_texts(texts)],
        "ids array<int>",
        TEXT_BYTES_AT_ONCE,
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `ids`, including added tokens, into a `decoded` text column.

    Invalid UTF-8 bytes become U+FFFD. Null and unknown IDs are skipped, and a null list decodes to an empty
    string. Any existing `decoded` column is replaced.
    """
    decoder = OffsetTableDecoder(_definition(tokenizer_path))
    return with_computed_columns(
        df, F.col("ids"), lambda ids: [decoder.decode(ids)], "decoded string"
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply the equivalent of `encode` followed by `decode`, using one Python worker per task instead of two."""
    tokenizer_config = _definition(tokenizer_path)
    encode_texts = _make_text_encoder(docs.sparkSession, tokenizer_config)
    decoder = OffsetTableDecoder(tokenizer_config)

    def round_trip(texts: pa.Array) -> list:
        ids = encode_texts(texts)
        return [ids, decoder.decode(ids)]

    return with_computed_columns(
        docs,
        F.col("text"),
        round_trip,
        "ids array<int>, decoded string",
        TEXT_BYTES_AT_ONCE,
    )


def _make_text_encoder(
    spark: SparkSession, tokenizer_config: dict
) -> Callable[[pa.Array], pa.ListArray]:
    encoder = BacktrackingEncoder(tokenizer_config)
    get_cache = cache_per_worker(
        spark, WordCache(encoder.encode_words, encoder.added_tokens)
    )
    return lambda texts: get_cache().encode(texts)


def _definition(tokenizer_path: str | None) -> dict:
    tokenizer_config = json.loads(read_tokenizer(tokenizer_path))
    if not is_plain_byte_level_bpe(tokenizer_config) or tokenizer_config["model"].get(
        "ignore_merges"
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers, without a normalizer, are supported"
        )
    return tokenizer_config


def _pre_tokenize(text: str) -> list[str]:
    if text.isascii() or text.strip().isprintable():
        return PRE_TOKENIZE_PATTERN.findall(text)
    # Whether a recently assigned character is a letter depends on the Unicode version, so defer to `tokenizers`.
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _longest_prefix(text: str, vocab: dict[str, int]) -> int:
    while text and text not in vocab:
        text = text[:-1]
    return vocab.get(text, NO_TOKEN)


class OffsetTableDecoder:
    """Decoder backed by a flat array of token bytes and an offset table indexed by token ID."""

    def __init__(self, tokenizer_config: dict):
        token_bytes = [*get_token_bytes(tokenizer_config), b""]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._lengths = np.array([len(token) for token in token_bytes])
        self._offsets = lengths_to_offsets(self._lengths)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        return [
            text
            for row_slice in slice_by_size(value_sizes(id_lists), IDS_AT_ONCE)
            for text in self._spell(id_lists[row_slice])
        ]

    def _spell(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids, list_offsets = flatten_lists(id_lists)
        unknown_id = len(self._lengths) - 1
        ids = pc.fill_null(ids.cast(pa.int64()), unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self._lengths[ids]
        texts = binary_array(
            self._bytes[concat_ranges(self._offsets[ids], lengths)],
            lengths_to_offsets(lengths)[list_offsets],
        )
        return (text.decode(errors="replace") for text in texts.to_pylist())


class TokenPairCache(dict):
    """Lazily populated cache of token pair compatibility, keyed by `left * size + right`.

    Tokens are numbered by rank: the 256 byte tokens first, then the merged tokens in merge order.
    """

    def __init__(self, merge_pairs: list[tuple[int, int] | None]):
        super().__init__()
        self.size = len(merge_pairs)
        self._parts = merge_pairs
        self._merged = {pair: token for token, pair in enumerate(merge_pairs) if pair}

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[key] = compatible = self.stay_apart(
            *divmod(key, self.size), until=self.size
        )
        return compatible

    def stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge ranked below `until` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. At each step, the two subtokens at the boundary must
        not have a merge that would have been applied earlier. For equal ranks, the leftmost merge applies first.
        """
        while self._merged.get((left, right), until) >= until:
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False


class BacktrackingEncoder:
    """BPE encoder for one tokenizer. Bytes are represented as Latin-1 strings so the automaton can search them."""

    def __init__(self, tokenizer_config: dict):
        self.added_tokens = {
            token["content"]: token["id"] for token in tokenizer_config["added_tokens"]
        }
        rank_by_symbol = {
            symbol: byte for byte, symbol in enumerate(build_byte_alphabet())
        }
        merge_pairs: list[tuple[int, int] | None] = [None] * 256
        self._spellings = [chr(byte) for byte in range(256)]
        for merge in tokenizer_config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in rank_by_symbol
                or left not in rank_by_symbol
                or right not in rank_by_symbol
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} doesn't make a new token from earlier ones"
                )
            rank_by_symbol[left + right] = len(merge_pairs)
            merge_pairs.append((rank_by_symbol[left], rank_by_symbol[right]))
            self._spellings.append(
                self._spellings[rank_by_symbol[left]]
                + self._spellings[rank_by_symbol[right]]
            )
        self._lengths = [len(token_text) for token_text in self._spellings]
        self._ids = np.array(
            [
                *map(tokenizer_config["model"]["vocab"].__getitem__, rank_by_symbol),
                *self.added_tokens.values(),
            ]
        )
        self._added_ranks = {
            token: len(merge_pairs) + index
            for index, token in enumerate(self.added_tokens)
        }
        self._pairs = TokenPairCache(merge_pairs)

        # A token is unreachable if its own bytes encode to a different token sequence.
        reachable = set(range(256))
        for token, (left, right) in enumerate(merge_pairs[256:], 256):
            if (
                left in reachable
                and right in reachable
                and self._pairs.stay_apart(left, right, until=token)
            ):
                reachable.add(token)
        self._usable = sorted(reachable)
        token_by_text = {self._spellings[token]: token for token in reachable}
        self._next_shorter = [
            _longest_prefix(text[:-1], token_by_text) for text in self._spellings
        ]

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        tokens: list[int] = []
        offsets = [0]
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self.added_tokens, key=len, reverse=True))
        )
        split_on_added_tokens = regex.compile(
            f"({added_token_pattern or '(?!)'})"
        ).split
        for word in words.cast(pa.string()).to_pylist():
            for segment in split_on_added_tokens(word):
                if segment in self._added_ranks:
                    tokens.append(self._added_ranks[segment])
                    continue
                for piece in _pre_tokenize(segment):
                    tokens += self._encode_piece(piece.encode().decode("latin-1"))
            offsets.append(len(tokens))
        return list_array(
            self._ids[np.array(tokens, np.int64)].astype(np.int32), np.array(offsets)
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._usable:
            automaton.add_word(
                self._spellings[token], (self._lengths[token] - 1, token)
            )
        automaton.make_automaton()
        return automaton

    def _encode_piece(self, piece: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._pairs
        vocab_size = self._pairs.size
        longest_matches = [NO_TOKEN] * len(piece)
        for end_index, (distance_to_start, token) in self._automaton.iter(piece):
            longest_matches[end_index - distance_to_start] = token

        tokens: list[int] = []
        position, token = 0, longest_matches[0]
        while True:
            if not tokens or pair_cache[tokens[-1] * vocab_size + token]:
                tokens.append(token)
                position += lengths[token]
                if position == len(piece):
                    return tokens
                token = longest_matches[position]
                continue
            while next_shorter[token] == NO_TOKEN:
                token = tokens.pop()
                position -= lengths[token]
            token = next_shorter[token]
