"""Answer natural-language sales questions by matching them against the model's vocabulary.

A question can include metrics, dimensions, filter values ("gold tier", "on Saturday"), a period ("last week",
"in March"), thresholds ("at least 100 orders") and a ranking ("top 3 items in each city"). Any other word that
is not a stop word is rejected, because ignoring a word like "except" would change the question's meaning.
Ambiguous questions are also rejected. A row limit requires an explicit number or a singular ranked dimension.
"""

import calendar
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.semantic.model import (
    Dimension,
    Member,
    Metric,
    UnresolvedNameError,
    spoken,
)
from chronomart.semantic.view import MetricView, Threshold
from chronomart.session import union_all

# Maps informal terms to member names. These are too vague to be synonyms in the model itself.
COMMON_SYNONYMS = {
    "spend": "total_revenue",
    "cost": "total_cogs",
    "margin": "gross_margin_pct",
    "units": "total_units",
    "average order value": "avg_order_value",
    "city": "trading_city",
    "location": "location_name",
    "item": "item_name",
    "menu item": "item_name",
    "menu category": "item_category",
    "sales channel": "order_channel",
    "month": "month_name",
    "day of week": "day_of_week_name",
    "day of the week": "day_of_week_name",
    "weekend": "is_weekend",
    "daily": "order_date",
}
# Words tokenized as filler rather than as filter values.
STOP_WORDS = frozenset(
    """a all an and are at bring brought by did do does each every for from get give had has have how in
    is list made make many me much my of on or our overall per please sell show sold tell the their them
    they to total was we were what which who with""".split()
)
MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
COMPARISONS = {
    "at least": ">=",
    "at most": "<=",
    "more than": ">",
    "over": ">",
    "above": ">",
    "less than": "<",
    "fewer than": "<",
    "under": "<",
    "below": "<",
}

# Regex patterns for fixed phrases, in order of precedence.
_PHRASE_PATTERNS = {
    "period": r"today|yesterday|(?:this|last) (?:week|month)|last (?P<days>\d{1,3}) days"
    rf"|in (?P<month>{'|'.join(MONTHS)})(?: (?P<year>[1-9]\d\d\d))?",
    "weekday": rf"(?P<day>{'|'.join(WEEKDAYS)})s?|on (?P<part>weekday|weekend)s",
    "threshold": rf"(?P<comparison>{'|'.join(COMPARISONS)}) \$?(?P<amount>\d+(?:\.\d+)?)",
    "ranking": r"(?:(?P<before>\d+) )?(?:(?P<down>top|best|highest|most)|bottom|worst|lowest|least|fewest)"
    r"(?: (?P<after>\d+))?",
}


@dataclass
class QueryRequest:
    """A parsed question, expressed as arguments to `MetricView.query`."""

    metrics: list[str] = field(default_factory=list)
    by: list[str] = field(default_factory=list)
    where: dict[str, list] = field(default_factory=dict)
    order_by: list[str] = field(default_factory=list)
    limit: int | None = None
    per: list[str] = field(default_factory=list)
    having: list[Threshold] = field(default_factory=list)


class _Token(NamedTuple):
    """A span of a question, classified as a fixed phrase, "metric", "dimension", "filler" or "value"."""

    kind: str
    text: str = ""
    member: Member | None = None
    match: re.Match | None = None


_BOUNDARY_TOKEN = _Token("edge")


def answer_question(view: MetricView, question: str, today: date) -> DataFrame:
    """Parse a question and run the resulting query. Periods are resolved relative to `today`."""
    return run_request(view, parse_question(view, question, today))


def run_request(view: MetricView, request: QueryRequest) -> DataFrame:
    """Run a query request against the metric view."""
    return view.query(**vars(request))


def parse_question(view: MetricView, question: str, today: date) -> QueryRequest:
    """Parse a question into a query request, or raise UnresolvedNameError."""
    text = spoken(
        re.sub(r"[?!,;]|\.$", " ", re.sub(r"(?<=\d),(?=\d{3})", "", question))
    )
    tokens = [
        _BOUNDARY_TOKEN,
        *_tokenize(text, _build_vocabulary(view)),
        _BOUNDARY_TOKEN,
    ]
    request = QueryRequest()
    if not any(token.kind == "metric" for token in tokens):
        available_metrics = ", ".join(
            spoken(metric.name) for metric in view.model.metrics
        )
        raise UnresolvedNameError(
            f"the question names no metric; ask about {available_metrics}"
        )
    for kind in ("period", "ranking"):
        if sum(token.kind == kind for token in tokens) > 1:
            raise UnresolvedNameError(f"the question has more than one {kind}")

    for index, token in enumerate(tokens):
        if token.kind == "metric" and token.member.name not in request.metrics:
            request.metrics.append(token.member.name)
        elif _is_grouping(tokens, index):
            request.by.append(token.member.name)
        elif token.kind == "value":
            candidates = (
                [tokens[index + 1].member]
                if tokens[index + 1].kind == "dimension"
                else view.model.dimensions
            )
            dimension, values = _resolve_dimension_value(view, token.text, candidates)
            request.where.setdefault(dimension, []).extend(values)
        elif token.kind == "period":
            request.where["order_date"] = _resolve_period_dates(token.match, today)
        elif token.kind == "weekday":
            request.where.setdefault("day_of_week_name", []).extend(
                _parse_weekdays(token.match)
            )
        elif token.kind == "threshold":
            request.having.append(_parse_threshold(tokens, index))
    for index, token in enumerate(tokens):
        if token.kind == "ranking":
            _apply_ranking(request, tokens, index)
    return request


def _is_grouping(tokens: list[_Token], index: int) -> bool:
    """Check whether a token is a group-by dimension, not a filter qualifier like "tier" in "gold tier"."""
    return tokens[index].kind == "dimension" and tokens[index - 1].kind != "value"


def _parse_threshold(tokens: list[_Token], index: int) -> Threshold:
    """Parse a threshold and bind it to the member right after it, falling back to the preceding one."""
    previous = next(
        token
        for token in reversed(tokens[:index])
        if token.text not in ("of", "is", "was")
    )
    match = tokens[index].match
    target = tokens[index + 1] if tokens[index + 1].member else previous
    if target.kind != "metric":
        raise UnresolvedNameError(f"{match[0]!r} applies to no metric")
    return Threshold(
        target.member.name, COMPARISONS[match["comparison"]], Decimal(match["amount"])
    )


def _apply_ranking(request: QueryRequest, tokens: list[_Token], index: int) -> None:
    """Set the request's sort order, limit and partitioning from the ranking token at `index`."""
    grouping_indices = [i for i in range(len(tokens)) if _is_grouping(tokens, i)]
    partition_indices = [
        i
        for i in grouping_indices
        if tokens[i - 1].text in ("each", "every", "per", "by")
    ]
    targets = [tokens[i] for i in grouping_indices if i not in partition_indices]
    if len(targets) != 1:
        raise UnresolvedNameError(
            f"{tokens[index].text!r} must rank exactly one dimension"
        )
    match, target = tokens[index].match, targets[0]
    limit_text = match["before"] or match["after"]
    request.order_by = [
        ("-" if match["down"] else "") + _find_ranking_metric(tokens, index),
        target.member.name,
    ]
    request.limit = (
        int(limit_text)
        if limit_text
        else 1 if target.text in _get_aliases(target.member) else None
    )
    request.per = [tokens[i].member.name for i in partition_indices]


def _find_ranking_metric(tokens: list[_Token], index: int) -> str:
    """Return the metric after the superlative or "by", falling back to the question's only metric."""
    remaining_tokens = [
        token for token in tokens[index:] if token.text not in ("total", "the", "their")
    ]
    for previous, token in pairwise(remaining_tokens):
        if token.kind == "metric" and (
            previous.kind == "ranking" or previous.text == "by"
        ):
            return token.member.name
    metric_names = {token.member.name for token in tokens if token.kind == "metric"}
    if len(metric_names) > 1:
        raise UnresolvedNameError(
            f"{tokens[index].text!r} could rank by any of {sorted(metric_names)}"
        )
    return metric_names.pop()


def _tokenize(text: str, vocabulary: dict[str, Member]) -> list[_Token]:
    """Split text into fixed phrases, model members, single stop words and values (runs of other words)."""
    member_pattern = "|".join(map(re.escape, sorted(vocabulary, key=len, reverse=True)))
    for kind, pattern in (*_PHRASE_PATTERNS.items(), ("member", member_pattern)):
        if match := re.search(rf"\b(?:{pattern})\b", text):
            token = _Token(kind, match[0], match=match)
            if kind == "member":
                member = vocabulary[match[0]]
                token = _Token(
                    "metric" if isinstance(member, Metric) else "dimension",
                    match[0],
                    member,
                )
            before = text[: match.start()]
            after = text[match.end() :]
            return [
                *_tokenize(before, vocabulary),
                token,
                *_tokenize(after, vocabulary),
            ]
    tokens = []
    for is_stop_word, words in groupby(text.split(), key=STOP_WORDS.__contains__):
        tokens += (
            [_Token("filler", word) for word in words]
            if is_stop_word
            else [_Token("value", " ".join(words))]
        )
    return tokens


def _get_aliases(member: Member) -> list[str]:
    common_aliases = (
        alias for alias, name in COMMON_SYNONYMS.items() if name == member.name
    )
    return [*common_aliases, *map(spoken, (member.name, *member.synonyms))]


def _build_vocabulary(view: MetricView) -> dict[str, Member]:
    members = (*view.model.dimensions, *view.model.metrics)
    members_by_alias = {
        alias: member for member in members for alias in _get_aliases(member)
    }
    return {
        _pluralize(alias): member for alias, member in members_by_alias.items()
    } | members_by_alias


def _pluralize(noun: str) -> str:
    if re.search(r"[^aeiou]y$", noun):
        return f"{noun[:-1]}ies"
    return f"{noun}es" if noun.endswith(("s", "sh", "ch")) else f"{noun}s"


def _resolve_dimension_value(
    view: MetricView, text: str, dimensions: Sequence[Dimension]
) -> tuple[str, list[str]]:
    """Return the single dimension with a value equal to `text`, ignoring case, and the matching values."""
    values_df = union_all(
        view.marts[view.model.table(dimension.table).mart].selectExpr(
            f"'{dimension.name}' AS dimension", f"string({dimension.column}) AS value"
        )
        for dimension in dimensions
    )
    matching_rows = values_df.where(F.lower("value") == text).distinct().collect()
    names = sorted({row.dimension for row in matching_rows})
    if len(names) != 1:
        raise UnresolvedNameError(
            f"{text!r} could be any of {names}" if names else f"{text!r} is unknown"
        )
    return names[0], sorted(row.value for row in matching_rows)


def _parse_weekdays(match: re.Match) -> list[str]:
    days = {"weekday": WEEKDAYS[:5], "weekend": WEEKDAYS[5:], None: [match["day"]]}[
        match["part"]
    ]
    return [day[:3].title() for day in days]


def _resolve_period_dates(period: re.Match, today: date) -> list[date]:
    """Return the dates in a period. A month without a year is the latest one starting on or before `today`."""
    monday = today - timedelta(days=today.weekday())
    first_of_month = today.replace(day=1)
    yesterday = today - timedelta(days=1)
    end_of_last_month = first_of_month - timedelta(days=1)
    if period["days"]:
        start_date, end_date = today - timedelta(days=int(period["days"])), yesterday
    elif period["month"]:
        month = MONTHS.index(period["month"]) + 1
        start_date = date(
            int(period["year"] or today.year - (month > today.month)), month, 1
        )
        end_date = start_date.replace(
            day=calendar.monthrange(start_date.year, month)[1]
        )
    else:
        start_date, end_date = {
            "today": (today, today),
            "yesterday": (yesterday, yesterday),
            "this week": (monday, today),
            "last week": (monday - timedelta(days=7), monday - timedelta(days=1)),
            "this month": (first_of_month, today),
            "last month": (end_of_last_month.replace(day=1), end_of_last_month),
        }[period[0]]
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
