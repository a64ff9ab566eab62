"""Batch-encode texts to token ids using a `tokenizers` file, encoding each distinct word only once."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from chronomart.llm.arrays import counts_to_offsets
from chronomart.llm.texts import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern, and the bytes that map to their own code points. The
# remaining bytes map, in order, to code points starting at 256.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Words up to this size, made of one- or two-byte characters, split identically in every Unicode version.
PLAIN_WORD_BYTES = 256

# Bytes that never start whitespace: printable ASCII, and UTF-8 lead bytes except C2 and E1 to E3.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in the `TOKENIZER_DIR` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if using the ids as merge ranks could change the output.

    Requires a plain byte-level BPE whose ids are in merge order and whose tokens encode to themselves.
    """
    config = json.loads(definition)
    if not _is_plain_byte_level_bpe(config):
        return None
    vocabulary = config["model"]["vocab"]
    model = Tokenizer.from_str(definition).model
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    in_merge_order = all(
        vocabulary[first] < vocabulary[second]
        for first, second in pairwise(merged_tokens)
    )
    if not in_merge_order or any(
        len(model.tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=256)
    )
    tokens = (*(token for token in vocabulary if len(token) == 1), *merged_tokens)
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }


class Encoder:
    """Batch encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A byte-level BPE never merges across the space before a word. Given its `merge_ranks`, texts are split
    at those spaces and only distinct words are encoded. Plain words use the faster tiktoken engine.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._by_rank = None
        if ranks:
            self._by_rank = tiktoken.Encoding(
                "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(self.id_count, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning their concatenated token ids and per-text offsets."""
        if self._by_rank is None:
            ids = self._each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).cast(pa.string()).dictionary_encode()
        )
        ids = self._words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _each(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            map(self._ids, texts.to_pylist()),
            pa.large_list(pa.uint32()),
            size=len(texts),
        )

    def _words(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids. Plain words are concatenated, encoded in one call, then split again."""
        is_plain = self._are_plain(words)
        data, offsets = flatten_bytes(words.filter(is_plain))
        ids = self._by_rank.encode_to_numpy(data.tobytes().decode())
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        plain_ids = pa.LargeListArray.from_arrays(token_offsets, ids)
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, self._each(words.filter(~is_plain))]).take(
            input_order
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Flag short, space-prefixed words that contain no added token and no character over two bytes."""
        data, offsets = flatten_bytes(words)
        data = np.pad(data, (0, 1))
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        is_plain = (data[starts] == ord(" ")) & _STARTS_WORD[data[starts + 1]]
        is_plain &= (sizes > 1) & (sizes <= PLAIN_WORD_BYTES)
        is_plain[
            np.searchsorted(offsets, np.flatnonzero(data >= 0xE0), side="right") - 1
        ] = False
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~pc.match_substring(words, added_token.content).to_numpy(
                zero_copy_only=False
            )
        return is_plain


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is a plain byte-level BPE, where each token character represents one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(added_token: dict) -> bool:
    content = added_token["content"]
    has_boundary_rules = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return content.isascii() and " " not in content and not has_boundary_rules
