"""Query engine that computes semantic-layer metrics from the marts."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.joins import join_lookup
from chronomart.operators.sizing import can_broadcast
from chronomart.operators.windows import with_global_row_number
from chronomart.quality.checks import TableProvider
from chronomart.semantic.model import (
    Dimension,
    Member,
    MetricModel,
    ModelTable,
    UnresolvedNameError,
    resolve_member,
)
from chronomart.session import create_literal_df, union_all
from chronomart.storage.scratch import materialize

_COMPARISON_OPERATORS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
}


@dataclass(frozen=True)
class Between:
    """An inclusive range filter on a dimension, from `first` to `last`, such as a date range."""

    first: Any
    last: Any


class Threshold(NamedTuple):
    """A HAVING condition on an aggregated metric, such as ("orders", ">=", 10)."""

    metric: str
    comparison: str
    value: Any


@dataclass(frozen=True)
class MetricView:
    """A metric model bound to its marts. Queries accept synonyms; results use canonical names.

    Only the tables a query needs are joined. Unmatched order lines are grouped under null, so no
    breakdown loses revenue. `profile` helps the joins detect hot keys.
    """

    model: MetricModel
    marts: TableProvider
    profile: DataFrame | None = None

    def query(
        self,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str, Collection | Between] | None = None,
        order_by: Sequence[str] = (),
        *,
        having: Sequence[Threshold] = (),
        limit: int | None = None,
        per: Sequence[str] = (),
        numbered: bool = False,
    ) -> DataFrame:
        """Compute the metrics grouped by the `by` dimensions.

        `where` filters on dimension values and `having` filters on aggregated metrics. `order_by`
        lists requested metrics or dimensions, with a leading "-" for descending order. Nulls sort
        last, and the dimensions break any remaining ties.

        `limit` keeps the top N rows in that order. With `per`, a subset of `by`, rows are sorted and
        limited within each partition and get a `group_rank` column. `numbered` adds a global row
        number as `position`.
        """
        group_dims = list(dict.fromkeys(map(self.model.dimension, by)))
        filters = [
            (self.model.dimension(name), allowed)
            for name, allowed in (where or {}).items()
        ]
        totals_df = self._totals(group_dims, filters)
        for metric, comparison, value in having:
            totals_df = totals_df.where(
                _COMPARISON_OPERATORS[comparison](
                    F.expr(self.model.metric(metric).expression), value
                )
            )
        result_df = totals_df.selectExpr(
            *(dimension.name for dimension in group_dims), *self._formulas(metrics)
        )

        sort_keys = [
            _sort_key(term, [*group_dims, *set(map(self.model.metric, metrics))])
            for term in order_by
        ]
        if not (sort_keys or per or numbered or limit is not None):
            return result_df
        sort_keys += [
            F.asc_nulls_last(name)
            for name in result_df.columns[: max(len(group_dims), 1)]
        ]
        if per:
            partition_cols = [
                resolve_member("requested dimension", group_dims, name).name
                for name in per
            ]
            rank = F.row_number().over(
                Window.partitionBy(partition_cols).orderBy(sort_keys)
            )
            result_df = result_df.withColumn("group_rank", rank)
            result_df = (
                result_df
                if limit is None
                else result_df.where(F.col("group_rank") <= limit)
            )
            sort_keys = [
                F.asc_nulls_last(name) for name in (*partition_cols, "group_rank")
            ]
        elif limit is not None:
            result_df = result_df.orderBy(sort_keys).limit(limit)
        if numbered:
            return with_global_row_number(result_df, "position", sort_keys).orderBy(
                "position"
            )
        return result_df.orderBy(sort_keys)

    def breakdowns(
        self, metrics: Sequence[str], dimension_names: Sequence[str]
    ) -> DataFrame:
        """Compute the metrics by each dimension separately, labelled with its name and string value."""
        dims_by_grain: dict[bool, list[Dimension]] = {}
        for dimension in dict.fromkeys(map(self.model.dimension, dimension_names)):
            relationship = self.model.relationship_to(dimension.table)
            dims_by_grain.setdefault(
                relationship is None or relationship.per_order, []
            ).append(dimension)
        totals_df = union_all(
            (
                self._totals_by_keys(dimensions)
                if per_order
                else self._totals_within_orders(dimensions)
            )
            for per_order, dimensions in dims_by_grain.items()
        )
        return totals_df.selectExpr(
            "dimension_name", "dimension_value", *self._formulas(metrics)
        )

    def validate(self) -> DataFrame:
        """Count the rows, distinct keys and unmatched order lines for each model table.

        Raises immediately if the model references a column that is missing from its marts.
        """
        key_counts_df = (
            union_all(map(self._key_uses, self.model.tables))
            .groupBy("model_table", "key")
            .agg(
                F.count_if("is_own").alias("rows"),
                F.count_if(~F.col("is_own")).alias("lines"),
            )
        )
        table_counts_df = key_counts_df.groupBy("model_table").agg(
            F.sum("rows").alias("rows"),
            F.expr("count_if(rows > 0 AND key IS NOT NULL)").alias("keys"),
            F.expr("sum(if(rows = 0 OR key IS NULL, lines, 0))").alias("unmatched"),
        )
        model_tables_df = create_literal_df(
            table_counts_df.sparkSession,
            [
                (table.name, table.mart, table.primary_key)
                for table in self.model.tables
            ],
            "model_table STRING, mart_table STRING, primary_key STRING",
        )
        is_dimension_table = F.col("model_table") != self.model.tables[0].name
        return model_tables_df.join(table_counts_df, "model_table", "left").select(
            *model_tables_df.columns,
            F.zeroifnull("rows").alias("row_count"),
            F.zeroifnull("keys").alias("distinct_keys"),
            F.when(is_dimension_table, F.zeroifnull("unmatched")).alias(
                "unmatched_lines"
            ),
        )

    def _key_uses(self, table: ModelTable) -> DataFrame:
        """Unpivot each row's primary key and any foreign keys in a single table scan."""
        is_base = table == self.model.tables[0]
        df = self._lines() if is_base else self.marts[table.mart]
        if missing := {
            d.column for d in self.model.dimensions if d.table == table.name
        } - set(df.columns):
            raise UnresolvedNameError(
                f"{table.mart} lacks the columns {sorted(missing)}"
            )
        key_exprs = [f"'{table.name}', string({table.primary_key}), true"]
        if is_base:
            key_exprs += [
                f"'{rel.table}', string({rel.column}), false"
                for rel in self.model.relationships
            ]
        return df.selectExpr(
            f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (model_table, key, is_own)"
        )

    def _totals(
        self,
        group_dims: list[Dimension],
        filters: list[tuple[Dimension, Collection | Between]],
    ) -> DataFrame:
        """Sum the facts and count distinct orders for each group.

        Broadcastable tables are joined directly to the order lines. Lines are then pre-aggregated
        per order before any other join, so that orders are shuffled instead of lines.
        """
        order_col = self.model.order_column
        required_dims = list(dict.fromkeys([*group_dims, *(d for d, _ in filters)]))
        shuffle_dims = [
            dimension
            for dimension in required_dims
            if self._needs_shuffle(dimension.table)
        ]
        map_side_dims = [
            dimension for dimension in required_dims if dimension not in shuffle_dims
        ]

        def join_and_filter(df: DataFrame, dimensions: list[Dimension]) -> DataFrame:
            df = self._attach(df, dimensions)
            for dimension, allowed in filters:
                df = (
                    df.where(_null_safe_isin(dimension.name, allowed))
                    if dimension in dimensions
                    else df
                )
            return df

        df = join_and_filter(self._lines(), map_side_dims)
        if shuffle_dims:
            pre_agg_cols = [
                order_col,
                *(d.name for d in map_side_dims if d in group_dims),
                *self._columns_leading_to(shuffle_dims),
            ]
            df = join_and_filter(
                df.groupBy(pre_agg_cols).agg(*self._sums()), shuffle_dims
            )
        order_count = F.count_distinct(order_col).alias("orders")
        return df.groupBy([dimension.name for dimension in group_dims]).agg(
            *self._sums(), order_count
        )

    def _needs_shuffle(self, table: str) -> bool:
        is_joined = self.model.relationship_to(table) is not None
        return is_joined and not can_broadcast(self.marts[self.model.table(table).mart])

    def _join_columns(self, table: ModelTable) -> dict[str, str]:
        """Map each join key column in the order lines to the matching column in `table`."""
        relationship = self.model.relationship_to(table.name)
        lines_df = self.marts[self.model.tables[0].mart]
        if (
            relationship.ids
            and {*relationship.ids} <= {*lines_df.columns}
            and {*table.ids} <= {*self.marts[table.mart].columns}
        ):
            return dict(zip(relationship.ids, table.ids, strict=True))
        return {relationship.column: table.primary_key}

    def _columns_leading_to(self, dimensions: Sequence[Dimension]) -> list[str]:
        columns = []
        for dimension in dimensions:
            if self.model.relationship_to(dimension.table) is None:
                columns.append(dimension.column)
            else:
                columns.extend(self._join_columns(self.model.table(dimension.table)))
        return list(dict.fromkeys(columns))

    def _totals_by_keys(self, dimensions: list[Dimension]) -> DataFrame:
        """Aggregate lines by order, then by each table's join key, so only aggregates are joined.

        Orders that collapse to a single row use a plain count, which is partially aggregated before
        the shuffle. Only orders that span multiple rows keep their ID, for a distinct count.
        """
        order_col = self.model.order_column
        key_cols = self._columns_leading_to(dimensions)
        dims_by_table: dict[str, list[Dimension]] = {}
        for dimension in dimensions:
            dims_by_table.setdefault(dimension.table, []).append(dimension)
        key_exprs = []
        for table, table_dims in dims_by_table.items():
            table_key_cols = self._columns_leading_to(table_dims)
            key_exprs += [
                f"'{table}'",
                *(name if name in table_key_cols else "NULL" for name in key_cols),
            ]
        order_totals_df = self._lines().groupBy(order_col, *key_cols).agg(*self._sums())
        split_order_key = F.expr(
            f"if(count(*) OVER (PARTITION BY {order_col}) = 1, NULL, struct({order_col}))"
        )
        stacked_df = order_totals_df.withColumn("_split", split_order_key).selectExpr(
            f"stack({len(dims_by_table)}, {', '.join(key_exprs)}) AS (_table, {', '.join(key_cols)})",
            "_split",
            *(fact.name for fact in self.model.facts),
        )
        unsplit_count = F.expr("count_if(_split IS NULL) AS _whole")
        key_totals_df = materialize(
            stacked_df.groupBy("_table", *key_cols, f"_split.{order_col}").agg(
                *self._sums(), unsplit_count
            )
        )
        labelled_df = union_all(
            self._labelled(
                key_totals_df.where(F.col("_table") == table), table_dims, "_whole"
            )
            for table, table_dims in dims_by_table.items()
        )
        order_count = F.expr(f"sum(_whole) + count(DISTINCT {order_col}) AS orders")
        return labelled_df.groupBy("dimension_name", "dimension_value").agg(
            *self._sums(), order_count
        )

    def _totals_within_orders(self, dimensions: list[Dimension]) -> DataFrame:
        """Aggregate by order and dimension value first, a shuffle-free step if lines are partitioned by order."""
        order_col = self.model.order_column
        group_cols = ("dimension_name", "dimension_value")
        order_totals_df = (
            self._labelled(self._lines(), dimensions)
            .groupBy(order_col, *group_cols)
            .agg(*self._sums())
        )
        return order_totals_df.groupBy(*group_cols).agg(
            *self._sums(), F.count(order_col).alias("orders")
        )

    def _labelled(
        self, df: DataFrame, dimensions: list[Dimension], *extra_cols: str
    ) -> DataFrame:
        """Join the dimensions and unpivot them into name/value rows, keeping the order key and facts."""
        stack_args = ", ".join(
            f"'{dimension.name}', string({dimension.name})" for dimension in dimensions
        )
        return self._attach(df, dimensions).selectExpr(
            f"stack({len(dimensions)}, {stack_args}) AS (dimension_name, dimension_value)",
            self.model.order_column,
            *(fact.name for fact in self.model.facts),
            *extra_cols,
        )

    def _lines(self) -> DataFrame:
        facts = {fact.name: F.expr(fact.expression) for fact in self.model.facts}
        return self.marts[self.model.tables[0].mart].withColumns(facts)

    def _attach(self, df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
        for table in self.model.tables:
            columns = {
                d.name: F.col(d.column) for d in dimensions if d.table == table.name
            }
            relationship = self.model.relationship_to(table.name)
            if columns and relationship is None:
                df = df.withColumns(columns)
            elif columns:
                join_keys = self._join_columns(table)
                lookup_df = self.marts[table.mart].select(
                    *(
                        F.col(lookup_col).alias(name)
                        for name, lookup_col in join_keys.items()
                    ),
                    *(column.alias(name) for name, column in columns.items()),
                )
                join_key, *extra_keys = join_keys
                df = join_lookup(
                    df.drop(*columns),
                    lookup_df,
                    join_key,
                    also=extra_keys,
                    spread_by=self.model.order_column,
                    profile=self.profile,
                )
        return df

    def _sums(self) -> list[Column]:
        return [F.sum(fact.name).alias(fact.name) for fact in self.model.facts]

    def _formulas(self, names: Sequence[str]) -> list[str]:
        metrics = dict.fromkeys(map(self.model.metric, names))
        return [f"{metric.expression} AS {metric.name}" for metric in metrics]


def _sort_key(term: str, requested: Sequence[Member]) -> Column:
    name = resolve_member(
        "requested metric or dimension", requested, term.removeprefix("-")
    ).name
    return F.desc_nulls_last(name) if term.startswith("-") else F.asc_nulls_last(name)


def _null_safe_isin(column: str, values: Collection | Between) -> Column:
    if isinstance(values, Between):
        return F.col(column).between(values.first, values.last)
    values = [values] if isinstance(values, str) else list(values)
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.isnull(column) if None in values else in_values
