"""BIO (begin, inside, outside) sequence tagging with a linear-chain CRF.

A token is an alphanumeric run or any other single visible character, and each line is a sequence. A
token's features are its own shape and word and those of its neighbours.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import hash_ranges, lookup_indices
from chronomart.llm.crf import LinearChain, fit
from chronomart.llm.texts import (
    ALPHANUMERIC,
    BLANK,
    DIGIT,
    NEWLINE,
    UPPER,
    flatten_characters,
)

# Maximum distance, in tokens, that a feature may look. Texts are separated by this many newlines.
CONTEXT_RADIUS = 4
MIN_WORD_COUNT = 8
TEXTS_PER_BATCH = 128

# A form encodes one of 256 symbols, or a word's character classes and whether it starts with a capital.
_NUM_FORMS = 256 + 16
_LENGTH_CLASS = np.searchsorted(
    [1, 2, 3, 4, 5, 8, 12, 15, 16, 19, 24, 32], np.arange(34)
)
_NUM_SHAPES = _NUM_FORMS * (_LENGTH_CLASS[-1] + 1) * 2


class Tokens(NamedTuple):
    """Tokens for a batch of texts. `start` and `end` are code point offsets within each token's text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    classes: np.ndarray
    form: np.ndarray
    word: np.ndarray

    @property
    def in_line(self) -> np.ndarray:
        return self.classes & NEWLINE == 0

    @property
    def shape(self) -> np.ndarray:
        """An id combining the token's form, its length class and whether whitespace follows it."""
        length_class = _LENGTH_CLASS.take(self.end - self.start, mode="clip")
        return (length_class * _NUM_FORMS + self.form) * 2 + (self.classes & BLANK > 0)


class Attribute(NamedTuple):
    """A categorical token feature with `choices` possible values, read at each relative offset in `distances`."""

    values: np.ndarray
    choices: int
    distances: Sequence[int] = (0,)


ContextExtractor = Callable[[list[str], Tokens], list[Attribute]]


def tokenize(texts: list[str]) -> Tokens:
    """Tokenize a batch of texts, keeping newlines as tokens."""
    classes, folded, offsets = flatten_characters(texts, newlines=CONTEXT_RADIUS)
    in_word = classes & ALPHANUMERIC > 0
    continues_word = in_word[1:] & in_word[:-1]
    is_visible = classes != BLANK
    starts = np.flatnonzero(is_visible & np.insert(~continues_word, 0, True))
    ends = np.flatnonzero(is_visible & np.append(~continues_word, True)) + 1
    token_classes = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
    word_form = 256 + 2 * (token_classes & ALPHANUMERIC) + (classes[starts] == UPPER)
    form = np.where(in_word[starts], word_form, folded[starts])
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return Tokens(
        row,
        starts - offsets[row],
        ends - offsets[row],
        token_classes,
        form,
        hash_ranges(folded, starts, ends),
    )


def _feature_indices(attributes: list[Attribute], tokens: np.ndarray) -> np.ndarray:
    """Return the feature indices of the given tokens. Each (attribute, distance) pair has its own index range."""
    rows, feature_offset = [], 0
    for values, cardinality, distances in attributes:
        for distance in distances:
            rows.append(values.take(tokens + distance, mode="wrap") + feature_offset)
            feature_offset += cardinality
    return np.stack(rows)


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger. State 0 is outside; states 2k + 1 and 2k + 2 begin and continue a span of the k-th kind."""

    kinds: list[str]
    vocabulary: np.ndarray
    context: ContextExtractor | None
    chain: LinearChain | None = None

    def attributes(self, texts: list[str], tokens: Tokens) -> list[Attribute]:
        """Return each token's form, shape and word features, plus any context features."""
        return [
            Attribute(tokens.form, _NUM_FORMS, range(-1, 2)),
            Attribute(tokens.shape, _NUM_SHAPES, (-2, -1, 0, 1, 2, 4)),
            Attribute(
                lookup_indices(tokens.word, self.vocabulary),
                len(self.vocabulary) + 1,
                range(-CONTEXT_RADIUS, 4),
            ),
            *(self.context(texts, tokens) if self.context else ()),
        ]

    def spans(self, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
        """Return (row, kind, start, end) for each predicted span in `texts`."""
        tokens = tokenize(texts)
        states = self.chain.decode(
            partial(_feature_indices, self.attributes(texts, tokens)), tokens.in_line
        )
        tagged = np.flatnonzero(states)
        first_tokens = tagged[states[tagged] % 2 == 1]
        last_tokens = tagged[(states[tagged + 1] == 0) | (states[tagged + 1] % 2 == 1)]
        kinds = [self.kinds[state // 2] for state in states[first_tokens]]
        rows = tokens.row[first_tokens]
        starts = tokens.start[first_tokens]
        ends = tokens.end[last_tokens]
        return zip(rows.tolist(), kinds, starts.tolist(), ends.tolist(), strict=True)


def train_tagger(
    training_data: DataFrame,
    context: ContextExtractor | None = None,
    max_rows: int = 20_000,
) -> Tagger:
    """Train a tagger on at most `max_rows` short examples, sampled by hash.

    `training_data` has `text` and `spans`, an array of (kind, start, end) in code points. Null texts and
    incomplete spans are ignored. If there are no spans, the tagger predicts none.
    """
    ordered_data = (
        training_data.select("text", "spans")
        .where("text IS NOT NULL")
        .orderBy(F.xxhash64("text", "spans"))
    )
    examples = [
        (text, [span for span in spans or () if span and None not in span])
        for text, spans in ordered_data.take(max_rows)
    ]
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    tokens = tokenize(["", *(text for text, _ in examples)])
    words, counts = np.unique(
        tokens.word[tokens.classes & DIGIT == 0], return_counts=True
    )
    tagger = Tagger(kinds, words[counts >= MIN_WORD_COUNT], context)

    batches = [
        _encode_batch(tagger, examples[start : start + TEXTS_PER_BATCH])
        for start in range(0, len(examples), TEXTS_PER_BATCH)
    ]
    from_state, to_state = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (to_state == 0)
        | (to_state % 2 == 1)
        | (from_state == to_state)
        | (from_state == to_state - 1)
    )
    n_features = sum(
        cardinality * len(distances)
        for _, cardinality, distances in tagger.attributes([""], tokenize([""]))
    )
    return replace(tagger, chain=fit(batches, n_features, allowed_transitions))


def _encode_batch(
    tagger: Tagger, examples: list[tuple[str, list]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = [text for text, _ in examples]
    tokens = tokenize(texts)
    states = np.zeros(len(tokens.row), np.int64)
    in_line = tokens.in_line
    position_keys = (tokens.row << 32) + tokens.start
    for row, (_, spans) in enumerate(examples):
        for span in spans:
            span_tokens = np.arange(
                *np.searchsorted(
                    position_keys, [(row << 32) + span.start, (row << 32) + span.end]
                )
            )
            continues_span = (span_tokens > span_tokens[:1]) & in_line[span_tokens - 1]
            states[span_tokens] = (
                2 * tagger.kinds.index(span.kind) + 1 + continues_span
            ) * in_line[span_tokens]
    return (
        _feature_indices(tagger.attributes(texts, tokens), np.arange(len(states))),
        in_line,
        states,
    )
