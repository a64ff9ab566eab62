"""Detect and redact sensitive spans using regex rules, plus a trained tagger for what the rules miss.

Scanning is a projection with no shuffle, so there is no key skew and a failed task is simply retried.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from chronomart.llm.documents import text_or_empty
from chronomart.llm.tagging import Tagger
from chronomart.llm.texts import slab_udf

_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_rule", pa.bool_()),
    ]
)


class Span(NamedTuple):
    """A text range in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int
    by_rule: bool


@dataclass(frozen=True)
class Rule:
    """A rule that detects the leftmost non-overlapping matches of `pattern`, filtered by `accepts`.

    `trigger` is a cheap RE2 prefilter that must match every text containing an accepted match.
    """

    kind: str
    pattern: str
    trigger: str
    accepts: Callable[["regex.Match"], bool] = bool


@dataclass(frozen=True)
class Scanner:
    """Detects spans with rules and a tagger. `checks` holds optional per-kind validators for tagger spans."""

    rules: Sequence[Rule]
    tagger: Tagger
    checks: Mapping[str, Callable[[str], bool]] = field(default_factory=dict)

    def find(self, column: str = "text") -> Column:
        """Return the `Span`s detected in a text column. Null text has no spans."""
        spans_udf = slab_udf(
            lambda texts: pa.array(self.spans(texts), pa.list_(_SPAN_ARROW_TYPE)),
            _SPANS_SQL_TYPE,
        )
        return spans_udf(F.make_valid_utf8(text_or_empty(column)))

    def redact(self, column: str = "text") -> Column:
        """Replace each span in a text column with its kind, e.g. [EMAIL]. Null text stays null."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(redacted, texts.to_pylist(), self.spans(texts))), pa.string()
            )

        redacted_text = slab_udf(redact_batch, "string")(
            F.make_valid_utf8(text_or_empty(column))
        )
        return F.when(F.col(column).isNotNull(), redacted_text)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans sorted by start, breaking ties by rule order with tagger spans last.

        All rule spans are kept. A tagger span is added unless it is contained in a rule span.
        """
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule in self.rules:
            pattern = regex.compile(rule.pattern)
            for row in np.flatnonzero(pc.match_substring_regex(texts, rule.trigger)):
                accepted = filter(rule.accepts, pattern.finditer(strings[row]))
                spans_by_row[row].extend(
                    Span(rule.kind, *match.span(), True) for match in accepted
                )
        for row, kind, start, end in self.tagger.spans(strings):
            if self.checks.get(kind, bool)(strings[row][start:end]):
                spans_by_row[row].append(Span(kind, start, end, False))
        return [
            _sort_spans(spans) if len(spans) > 1 else spans for spans in spans_by_row
        ]


def _sort_spans(spans: list[Span]) -> list[Span]:
    sorted_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.by_rule or span.end > max_end:
            sorted_spans.append(span)
            max_end = max(max_end, span.end)
    return sorted_spans


def redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace the sorted `spans` in `text` with placeholders. Overlapping spans use the first one's."""
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])
