"""Declarative data quality checks, run in batches with one scan per table and one shuffle.

A check maps each row to two counters, `rows` and `marks`, which are summed per check and value. The
check's `verdict` expression converts those sums to a failure count: a value counted twice is a
duplicate, and a value with no match in its parent table is an orphan. Counters are partially aggregated
before the shuffle and no joins are needed, so heavily skewed values add no extra cost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chronomart.operators.intervals import count_overlaps, overlapping_pairs
from chronomart.operators.joins import join_lookup
from chronomart.session import create_literal_df, union_all
from chronomart.storage.scratch import materialize

CHECK_NAME_COLUMNS = ("table_name", "column_name", "check_name")
ROW_COUNT_EXPR = "rows"
DUPLICATE_COUNT_EXPR = "if(rows > 1, rows, 0)"
HASHED_KEY_PATTERN = r"\A[0-9a-f]{32}\z"


class TableProvider(Protocol):
    """An object that provides DataFrames by name, such as a dict or `Models`."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class CheckAggregation:
    """An aggregation that filters a table by `when`, groups by `value` and sums `rows` and `marks`.

    All four are SQL. Values are compared as strings unless they are integer columns or `is_integer` is set.
    """

    table: str
    when: str
    value: str = "NULL"
    rows: str = "1"
    marks: str = "0"
    is_integer: bool = False


@dataclass(frozen=True)
class Check:
    """A data quality assertion about a table.

    `verdict` is a SQL expression that computes a value's failure count from its summed `rows` and `marks`.
    A check that can't be expressed as aggregations defines a `query` for its failing rows instead, and
    optionally a cheaper `count` query.
    """

    table: str
    column: str
    name: str
    tallies: tuple[CheckAggregation, ...] = ()
    verdict: str = ROW_COUNT_EXPR
    query: Callable[[TableProvider], DataFrame] | None = None
    count: Callable[[TableProvider], DataFrame] | None = None
    severity: str = "error"
    audit_table: str | None = None

    def as_warning(self) -> Check:
        """Return a copy whose failures are reported as non-blocking warnings."""
        return replace(self, severity="warn")

    def keeping_failures(self, audit_table: str) -> Check:
        """Return a copy whose failing rows are stored in `audit_table` during a build."""
        return replace(self, audit_table=audit_table)

    def where(self, scope: str) -> Check:
        """Return a copy that only checks rows matching the SQL predicate `scope`."""
        if not self.tallies:
            raise ValueError(
                f"{self.name} takes no scope; check a filtered table instead"
            )
        primary_agg, *other_aggs = self.tallies
        return replace(
            self,
            tallies=(
                replace(primary_agg, when=f"({scope}) AND ({primary_agg.when})"),
                *other_aggs,
            ),
        )


def not_null(table: str, column: str) -> Check:
    """Build a check that fails for each null value. This is the only column check that rejects nulls."""
    return Check(
        table, column, "not_null", (CheckAggregation(table, f"{column} IS NULL"),)
    )


def not_negative(table: str, column: str) -> Check:
    """Build a check that fails for each row with a negative value."""
    return Check(
        table,
        column,
        "not_negative",
        (CheckAggregation(table, f"{column} < 0", column),),
    )


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that fails for each row whose value does not exactly match one of `values`."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    in_list = ", ".join(f"'{value}'" for value in escaped)
    return Check(
        table,
        column,
        "accepted_values",
        (CheckAggregation(table, f"{column} NOT IN ({in_list})", column),),
    )


def rule(table: str, name: str, condition: str) -> Check:
    """Build a check that fails for each row where a SQL condition is false or null."""
    return Check(
        table, condition, name, (CheckAggregation(table, f"({condition}) IS NOT TRUE"),)
    )


def unique(table: str, column: str) -> Check:
    """Build a check that fails for every row with a duplicated value."""
    agg = CheckAggregation(table, f"{column} IS NOT NULL", column)
    return Check(table, column, "unique", (agg,), DUPLICATE_COUNT_EXPR)


def unique_combination(table: str, *columns: str) -> Check:
    """Build a check that fails for every row with a duplicated composite key, using null-safe equality."""
    agg = CheckAggregation(
        table,
        "true",
        f"to_json(array({', '.join(f'string({name})' for name in columns)}))",
    )
    return Check(
        table, ",".join(columns), "unique_combination", (agg,), DUPLICATE_COUNT_EXPR
    )


def relationship(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Build a foreign key check that fails for each row with no match in `parent`. Column types must match."""
    child_agg = CheckAggregation(table, f"{column} IS NOT NULL", column)
    parent_agg = CheckAggregation(
        parent, "true", parent_column or column, rows="0", marks="1"
    )
    return Check(
        table,
        column,
        "relationships",
        (child_agg, parent_agg),
        "if(marks = 0, rows, 0)",
    )


def exactly_one_current(table: str, key: str) -> Check:
    """Build a check that fails for each key in an SCD2 table without exactly one current version."""
    agg = CheckAggregation(table, "true", key, marks="if(is_current, 1, 0)")
    return Check(table, key, "exactly_one_current", (agg,), "if(marks = 1, 0, 1)")


def no_overlapping_versions(table: str, key: str) -> Check:
    """Build a check that fails for each pair of a key's versions with overlapping validity intervals."""
    return Check(
        table,
        key,
        "no_overlapping_versions",
        query=lambda tables: overlapping_pairs(tables[table], key).withColumnRenamed(
            "entity_id", key
        ),
        count=lambda tables: count_overlaps(tables[table], key),
    )


def run_checks(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Return one row per check with its `failing_rows` count and `status` (pass, warn or error)."""
    return _build_check_results(checks, _totals(checks, tables))


def run_checks_eagerly(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Compute the results of `run_checks` eagerly, shuffling less data when uniqueness checks pass.

    Uniqueness is prechecked with hashes or bitmaps. A passing precheck proves that the values are unique.
    A failure may be a false positive, so the check is rerun on the original values.
    """
    prechecks = [_to_uniqueness_precheck(check, tables) for check in checks]
    totals_df = _totals(prechecks, tables)
    failures = dict(totals_df.collect())
    if recheck_indices := [
        index for index in failures if prechecks[index] is not checks[index]
    ]:
        exact_counts = dict(
            _totals([checks[index] for index in recheck_indices], tables).collect()
        )
        failures |= {
            index: exact_counts.get(position)
            for position, index in enumerate(recheck_indices)
        }
    return _build_check_results(
        checks,
        create_literal_df(
            totals_df.sparkSession, failures.items(), "check INT, failures BIGINT"
        ),
    )


def _to_uniqueness_precheck(check: Check, tables: TableProvider) -> Check:
    """Convert a uniqueness check to a cheaper one that never misses a duplicate. Return others unchanged.

    Non-integer values are hashed. Integers are grouped into buckets of 32, and each adds its own bit to the
    bucket's sum. Only a duplicate causes a carry, which leaves fewer set bits than rows.
    """
    if check.verdict != DUPLICATE_COUNT_EXPR:
        return check
    (agg,) = check.tallies
    value = agg.value
    agg = replace(agg, is_integer=True)
    if not isinstance(
        tables[agg.table].selectExpr(value).schema[0].dataType, IntegralType
    ):
        return replace(
            check, tallies=(replace(agg, value=f"xxhash64(string({value}))"),)
        )
    bitmap_agg = replace(
        agg,
        value=f"shiftright({value}, 5)",
        marks=f"shiftleft(1L, int(({value}) & 31))",
    )
    return replace(
        check, tallies=(bitmap_agg,), verdict="rows - zeroifnull(bit_count(marks))"
    )


def _totals(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Count the `failures` of each `check`, identified by list index. Passing checks may be omitted."""
    count_dfs = [
        _count_query_failures(check, tables)
        .toDF("failures")
        .withColumn("check", F.lit(index))
        for index, check in enumerate(checks)
        if check.query
    ]
    if any(check.tallies for check in checks):
        count_dfs.append(_failing_sums(checks, tables).select("check", "failures"))
    return (
        union_all(count_dfs).groupBy("check").agg(F.sum("failures").alias("failures"))
    )


def _build_check_results(checks: Sequence[Check], totals_df: DataFrame) -> DataFrame:
    return (
        _build_check_metadata(checks, totals_df)
        .join(totals_df, "check", "left")
        .selectExpr(
            *CHECK_NAME_COLUMNS,
            "coalesce(failures, 0) AS failing_rows",
            "if(failures > 0, severity, 'pass') AS status",
        )
    )


def failing_rows(check: Check, tables: TableProvider) -> DataFrame:
    """Return the rows that fail a check."""
    if check.query:
        return check.query(tables)
    primary_agg = check.tallies[0]
    candidates_df = tables[check.table].where(primary_agg.when)
    if check.verdict == ROW_COUNT_EXPR:
        return candidates_df
    # Wrap the join key in a JSON array to make the join null-safe.
    failing_values_df = _failing_sums([check], tables).selectExpr(
        "to_json(array(value)) AS _value"
    )
    keyed_df = candidates_df.selectExpr(
        "*", f"to_json(array(string({primary_agg.value}))) AS _value"
    )
    all_columns = ", ".join(candidates_df.columns)
    return join_lookup(
        keyed_df, failing_values_df, "_value", spread_by=all_columns, how="left_semi"
    ).drop("_value")


def find_failing_ids(
    checks: Sequence[Check], tables: TableProvider, id_columns: Mapping[str, str]
) -> DataFrame:
    """Return the `id` of each failing row with its table, column and check names.

    One scan of each table finds the failing values. A second finds the matching rows, for failed checks
    only. `id_columns` maps every checked table to its ID column.
    """
    first_table = checks[0].table
    id_dfs = [
        tables[first_table]
        .selectExpr("0 AS check", f"{id_columns[first_table]} AS id")
        .limit(0)
    ]
    structs_by_table = defaultdict(list)
    failed_indices = set()
    if any(check.tallies for check in checks):
        label_expr = f"{_check_value_key_expr('check', 'value')} AS label"
        labels_df = materialize(
            _failing_sums(checks, tables).selectExpr("check", label_expr, "failures")
        )
        failed_indices = {
            row.check for row in labels_df.select("check").distinct().collect()
        }
    for index, check in enumerate(checks):
        if check.query:
            id_dfs.append(
                check.query(tables).selectExpr(
                    f"{index} AS check", f"{id_columns[check.table]} AS id"
                )
            )
        elif index in failed_indices:
            primary_agg = check.tallies[0]
            value = (
                "NULL"
                if check.verdict == ROW_COUNT_EXPR
                else _check_value_key_expr(index, f"string({primary_agg.value})")
            )
            structs_by_table[check.table].append(
                f"if({primary_agg.when}, struct({index} AS check, string({value}) AS label), NULL)"
            )
    if structs_by_table:
        candidates_df = union_all(
            tables[name].selectExpr(
                f"inline(array({', '.join(structs)}))", f"{id_columns[name]} AS id"
            )
            for name, structs in structs_by_table.items()
        ).where("check IS NOT NULL")
        joined_df = join_lookup(
            candidates_df, labels_df.drop("check"), "label", spread_by="id"
        )
        id_dfs.append(
            joined_df.where("label IS NULL OR failures > 0").select("check", "id")
        )
    failures_df = union_all(id_dfs)
    return failures_df.join(
        F.broadcast(_build_check_metadata(checks, failures_df)), "check"
    ).select(*CHECK_NAME_COLUMNS, "id")


def _check_value_key_expr(check_index: int | str, value: str) -> str:
    """Return a SQL expression for a non-null string key that identifies a (check, value) pair."""
    return f"concat_ws(':', {check_index}, {value})"


def find_failing_values(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Return the values that fail column checks, as strings, with their number of `occurrences`."""
    sums_df = _failing_sums(checks, tables)
    return sums_df.join(
        F.broadcast(_build_check_metadata(checks, sums_df)), "check"
    ).selectExpr(
        "table_name", "column_name", "value AS failing_value", "rows AS occurrences"
    )


def find_rule_violations(rules: Sequence[Check], rows: DataFrame) -> DataFrame:
    """Return each row once per rule it violates, tagged with `rule_name`, using a single scan."""
    violation_exprs = ", ".join(
        f"if({check.tallies[0].when}, '{check.name}', NULL)" for check in rules
    )
    return rows.selectExpr(
        f"explode(array({violation_exprs})) AS rule_name", "*"
    ).where("rule_name IS NOT NULL")


def _count_query_failures(check: Check, tables: TableProvider) -> DataFrame:
    return check.count(tables) if check.count else check.query(tables).groupBy().count()


def _build_check_metadata(
    checks: Sequence[Check], reference_df: DataFrame
) -> DataFrame:
    rows = [
        (index, check.table, check.column, check.name, check.severity)
        for index, check in enumerate(checks)
    ]
    schema = "check INT, table_name STRING, column_name STRING, check_name STRING, severity STRING"
    return create_literal_df(reference_df.sparkSession, rows, schema)


def _failing_sums(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Sum the counters per check and `value`, and return the groups that fail.

    Integers and hashed keys (decoded to 16 bytes) are converted to strings only after aggregation.
    """
    dfs_by_table = {
        name: tables[name]
        for name in {agg.table for check in checks for agg in check.tallies}
    }
    integer_columns = {
        (name, field.name)
        for name, df in dfs_by_table.items()
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    }
    structs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        is_integer = all(
            agg.is_integer or (agg.table, agg.value) in integer_columns
            for agg in check.tallies
        )
        for agg in check.tallies:
            integer_expr, string_expr = (
                (agg.value, "NULL") if is_integer else ("NULL", agg.value)
            )
            structs_by_table[agg.table].append(
                f"if({agg.when}, struct({index} AS check, bigint({integer_expr}) AS integer,"
                f" string({string_expr}) AS value, {agg.rows} AS rows, {agg.marks} AS marks), NULL)"
            )
    counters_df = union_all(
        dfs_by_table[name].selectExpr(f"inline(array({', '.join(structs)}))")
        for name, structs in structs_by_table.items()
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {check.verdict}" for index, check in enumerate(checks)
    )
    return (
        counters_df.where("check IS NOT NULL")
        .withColumn(
            "digest", F.when(F.col("value").rlike(HASHED_KEY_PATTERN), F.unhex("value"))
        )
        .withColumn("value", F.expr("if(digest IS NULL, value, NULL)"))
        .groupBy("check", "integer", "digest", "value")
        .agg(F.sum("rows").alias("rows"), F.sum("marks").alias("marks"))
        .withColumn("failures", F.expr(f"CASE check {when_clauses} END"))
        .where("failures > 0")
        .withColumn(
            "value", F.expr("coalesce(value, string(integer), lower(hex(digest)))")
        )
    )
