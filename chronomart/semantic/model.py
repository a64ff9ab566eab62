"""Metric model definitions and member lookup by name or synonym."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass


class UnresolvedNameError(LookupError):
    """Raised when a name is unknown or ambiguous for the requested member type."""


def spoken(name: str) -> str:
    """Normalize a name to lowercase, space-separated words for comparison."""
    return " ".join(name.replace("_", " ").lower().split())


@dataclass(frozen=True, kw_only=True)
class Member:
    """Base class for model members that a request can reference by name."""

    synonyms: tuple[str, ...] = ()
    comment: str = ""


@dataclass(frozen=True)
class ModelTable(Member):
    """A logical table backed by a mart. `ids` are integer columns that form an alternate key."""

    name: str
    mart: str
    primary_key: str
    ids: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship(Member):
    """A foreign key from `column` in the fact table to the primary key of `table`.

    `per_order` indicates that all lines of an order normally share the same key value. It is only
    a pre-aggregation hint and does not affect results. `ids` correspond to the referenced table's
    `ids` and replace the hashed key as the join key when both marts contain them.
    """

    name: str
    column: str
    table: str
    ids: tuple[str, ...] = ()
    per_order: bool = True


@dataclass(frozen=True)
class Fact(Member):
    """An additive measure defined as a row-level SQL expression on the fact table."""

    name: str
    expression: str


@dataclass(frozen=True)
class Dimension(Member):
    """A table column used for grouping or filtering."""

    name: str
    table: str
    column: str


@dataclass(frozen=True)
class Metric(Member):
    """A SQL expression over a group's aggregates.

    A fact name refers to its sum, and `orders` is the distinct order count. Metrics are evaluated
    after aggregation, so a ratio is always a ratio of sums.
    """

    name: str
    expression: str


MEMBER_TYPES = {
    "tables": ModelTable,
    "relationships": Relationship,
    "facts": Fact,
    "dimensions": Dimension,
    "metrics": Metric,
}


@dataclass(frozen=True)
class MetricModel:
    """A star schema whose first table is the fact table. `order_column` identifies each fact row's order."""

    name: str
    comment: str
    order_column: str
    tables: tuple[ModelTable, ...]
    relationships: tuple[Relationship, ...]
    facts: tuple[Fact, ...]
    dimensions: tuple[Dimension, ...]
    metrics: tuple[Metric, ...]

    def table(self, name: str) -> ModelTable:
        """Look up a table by name or synonym."""
        return resolve_member("table", self.tables, name)

    def dimension(self, name: str) -> Dimension:
        """Look up a dimension by name or synonym."""
        return resolve_member("dimension", self.dimensions, name)

    def metric(self, name: str) -> Metric:
        """Look up a metric by name or synonym."""
        return resolve_member("metric", self.metrics, name)

    def relationship_to(self, table: str) -> Relationship | None:
        """Return the relationship to `table`, or None if there is none, as for the fact table itself."""
        return next((rel for rel in self.relationships if rel.table == table), None)

    def to_dict(self) -> dict:
        """Return the model definition as a JSON-serializable dictionary."""
        return asdict(self)

    @classmethod
    def from_dict(cls, definition: dict) -> MetricModel:
        """Build a model from a dictionary produced by `to_dict`."""
        members = {
            kind: tuple(member_cls(**_lists_to_tuples(m)) for m in definition[kind])
            for kind, member_cls in MEMBER_TYPES.items()
        }
        return cls(**{**definition, **members})


def _lists_to_tuples(values: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }


def resolve_member[Found: Member](
    kind: str, members: Iterable[Found], name: str
) -> Found:
    """Return the member with this name or synonym, raising `UnresolvedNameError` unless exactly one matches."""
    matches = [m for m in members if spoken(name) in map(spoken, (m.name, *m.synonyms))]
    if not matches:
        raise UnresolvedNameError(f"no {kind} is called {name!r}")
    if len(matches) > 1:
        raise UnresolvedNameError(
            f"{kind} {name!r} could be any of {[m.name for m in matches]}"
        )
    return matches[0]
