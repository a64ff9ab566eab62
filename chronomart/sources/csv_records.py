"""Strict CSV parsing and type validation using built-in Spark expressions.

Spark's CSV reader is too permissive to validate a file before loading: it accepts unclosed
quotes, rounds excess decimal places and supports only one null marker.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.sources.schemas import TIMESTAMP_TYPE, ColumnTypes

# Strings parsed as null, whether quoted or not.
NULL_VALUES = ("", "NULL", "null")

# Matches a quoted or unquoted field with its padding and trailing comma. Possessive quantifiers keep
# matching linear and prevent stack overflows on fields of any length.
FIELD_PATTERN = r' *+("(?:[^"]++|"")*+"|(?!")[^,]*+) *+,'

# Accepted formats for non-string, non-numeric types.
TYPE_PATTERNS = {
    "BOOLEAN": r"(?i:true|false)",
    "DATE": r"\d{4}-\d\d-\d\d",
    TIMESTAMP_TYPE: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def parse_records(lines_df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Parse `line_text` into typed `columns` and add a `problem` column that is null for valid rows.

    The first column is the record ID and must not be null.
    """
    split_df = lines_df.selectExpr(
        "*",
        rf"regexp_extract_all(line_text || ',', r'\G{FIELD_PATTERN}') AS _fields",
        rf"line_text || ',' RLIKE r'\A(?:{FIELD_PATTERN})*+\z' AS _well_quoted",
    )
    unquoted_df = split_df.selectExpr(
        "*",
        *(
            f"{_unquote_expr(f'get(_fields, {i})')} AS _text_{i}"
            for i in range(len(columns))
        ),
    )
    typed_df = unquoted_df.selectExpr(
        "*",
        *(
            f"{_strict_cast_expr(f'_text_{i}', data_type)} AS {name}"
            for i, (name, data_type) in enumerate(columns.items())
        ),
    )
    type_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {_has_value_expr(f'_text_{i}')} THEN '{name} is not a valid {data_type}'"
        for i, (name, data_type) in enumerate(columns.items())
        if data_type != "STRING"
    )
    id_col = next(iter(columns))
    error_expr = f"""
        CASE WHEN NOT _well_quoted THEN 'broken quotes'
             WHEN size(_fields) <> {len(columns)} THEN 'wrong number of fields'
             {type_error_cases}
             WHEN {id_col} IS NULL THEN '{id_col} is missing' END"""
    return typed_df.select(
        *lines_df.columns, *columns, F.expr(error_expr).alias("problem")
    )


def _unquote_expr(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, rtrim({field}))"""


def _has_value_expr(column: str) -> str:
    return f"{column} NOT IN {NULL_VALUES}"


def _strict_cast_expr(column: str, data_type: str) -> str:
    """Build a SQL cast that returns null for null markers, malformed values and lossy conversions."""
    if data_type == "STRING":
        return f"if({_has_value_expr(column)}, {column}, NULL)"
    if data_type in TYPE_PATTERNS:
        pattern = TYPE_PATTERNS[data_type]
        cast_input = column
    elif decimal_match := re.fullmatch(r"DECIMAL\(\d+,(\d+)\)", data_type):
        pattern = rf"[+-]?\d++(\.(?=\d)\d{{0,{decimal_match[1]}}}0*+)?"
        cast_input = column
    else:
        pattern = r"[+-]?\d++(\.0++)?"
        cast_input = f"substring_index({column}, '.', 1)"
    return rf"if({column} RLIKE r'\A{pattern}\z', try_cast({cast_input} AS {data_type}), NULL)"
