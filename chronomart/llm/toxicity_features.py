"""Dense text features for the tree-based toxicity classifier."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chronomart.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    hash_ranges,
    keep_leading_bytes,
    mix64,
    lookup_indices,
    find_true_runs,
)
from chronomart.llm.texts import ALPHANUMERIC, LETTER, SYMBOL, UPPER, flatten_characters

# Each word yields lexicon terms for itself and for prefixes of these lengths, which match its inflections.
STEM_LENGTHS = (3, 5, 7)
NO_TERM = np.uint64(0)
# Minimum log-odds for a learned term to count as weak, fair and strong evidence of toxicity.
EVIDENCE_THRESHOLDS = (0.4, 1.3, 2.5)

# Common English insults. The learned lexicon adds terms from the labelled data, in any language.
INSULTS = """asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser
    moron morons prick scumbag shit stupid""".split()
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself ur du dich dir dein deine tu toi vous votre tú usted ustedes".split()

FEATURES = (
    *(
        f"{tier}_{measure}"
        for tier in ("weak", "fair", "strong")
        for measure in ("density", "variety")
    ),
    "evidence_density",
    "greatest_evidence",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capitals",
    "exclamations",
    "punctuation",
    "disguised_letters",
    "stretched_letters",
    "log_words",
)

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_MASK_SYMBOL = np.isin(np.arange(256), list(b"@$!*"))


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms and their toxicity `evidence`, one row per version. The last column is for unknown terms."""

    terms: np.ndarray
    evidence: np.ndarray


class Words(NamedTuple):
    """Tokenized texts: character arrays (see `flatten_characters`), plus each word's `row` and `terms`."""

    classes: np.ndarray
    folded: np.ndarray
    offsets: np.ndarray
    disguised: np.ndarray
    row: np.ndarray
    terms: np.ndarray


def tokenize_words(texts: list[str]) -> Words:
    """Split texts into lowercase words, normalizing leetspeak digits and word-internal symbols to letters."""
    classes, folded, offsets = flatten_characters(texts)
    in_word = classes & ALPHANUMERIC > 0
    is_letter = classes & LETTER > 0
    starts, ends = find_true_runs(_IS_MASK_SYMBOL.take(folded))
    run_indices, positions = expand_ranges(
        (ends - starts) * (in_word[starts - 1] & in_word[ends])
    )
    in_word[starts[run_indices] + positions] = True
    normalized = _LEETSPEAK_TABLE.take(folded)
    is_obfuscated = (
        in_word & ~is_letter & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
    )

    starts, ends = find_true_runs(in_word)
    prefixes = sliding_uint64(normalized)[starts]
    stems = (
        np.where(
            ends - starts >= n, mix64(keep_leading_bytes(prefixes, n), -n), NO_TERM
        )
        for n in STEM_LENGTHS
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return Words(
        classes,
        folded,
        offsets,
        is_obfuscated,
        rows,
        np.stack([hash_ranges(normalized, starts, ends), *stems]),
    )


_INSULTS, _SECOND_PERSON = (
    tokenize_words(word_list).terms[0] for word_list in (INSULTS, SECOND_PERSON)
)


def dense_features(
    texts: list[str], lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Compute one row of `FEATURES` per text. `versions` selects the lexicon evidence row for each text."""
    words, n_texts = tokenize_words(texts), len(texts)
    n_words = np.maximum(np.bincount(words.row, minlength=n_texts), 1)

    def compute_density(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, n_texts) / n_words

    def count_characters(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    def max_per_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts)
        np.maximum.at(maxima, rows, values)
        return maxima

    term_indices = lookup_indices(words.terms.reshape(-1), lexicon.terms).reshape(
        words.terms.shape
    )
    hits = np.flatnonzero((term_indices < len(lexicon.terms)).any(axis=0))
    rows = words.row[hits]
    evidence = lexicon.evidence[versions[rows], term_indices[:, hits]].max(axis=0)
    is_first = np.zeros(len(hits), bool)
    is_first[np.unique(mix64(words.terms[0, hits], rows), return_index=True)[1]] = True
    columns = []
    for threshold in EVIDENCE_THRESHOLDS:
        columns.append(compute_density(rows[evidence >= threshold]))
        columns.append(
            compute_density(rows[is_first & (evidence >= threshold)]) * np.sqrt(n_words)
        )

    keyword_ids = lookup_indices(
        words.terms[0], np.concatenate([_INSULTS, _SECOND_PERSON])
    )
    insults = np.flatnonzero(keyword_ids < len(_INSULTS))
    pronouns = np.flatnonzero(
        (keyword_ids >= len(_INSULTS))
        & (keyword_ids < len(_INSULTS) + len(_SECOND_PERSON))
    )
    abusive_words = np.union1d(insults, hits[evidence >= EVIDENCE_THRESHOLDS[1]])
    is_repeat = words.folded == np.roll(words.folded, 1)
    columns += [
        compute_density(rows, evidence),
        max_per_text(rows, evidence),
        compute_density(words.row[insults]),
        compute_density(words.row[pronouns]),
        max_per_text(
            words.row[abusive_words], _proximity(abusive_words, pronouns, words.row)
        ),
        count_characters(words.classes == UPPER) / np.diff(words.offsets),
        count_characters((words.folded == ord("!")) | (words.folded == ord("?")))
        / n_words,
        count_characters(words.classes == SYMBOL) / np.diff(words.offsets),
        count_characters(words.disguised) / n_words,
        count_characters(
            is_repeat & np.roll(is_repeat, 1) & (words.classes & LETTER > 0)
        )
        / n_words,
        np.log(n_words),
    ]
    return np.column_stack(columns)


def _proximity(
    positions: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the inverse distance from each word position to the nearest target in its text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbors = targets.take(
        np.searchsorted(targets, positions) - [[1], [0]], mode="clip"
    )
    return (
        (rows[neighbors] == rows[positions])
        / np.maximum(np.abs(neighbors - positions), 1)
    ).max(axis=0)
