"""Helpers for building small test inputs and comparing results. All names and addresses are fictional."""

import csv
import json
import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.statements import build_statement
from chronomart.storage.table import TableVersion


def march(day: int, hour: float = 6) -> datetime:
    """Return a timestamp relative to March 2026, where day 0 is the last day of February."""
    return datetime(2026, 2, 28) + timedelta(days=day, hours=hour)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` SQL expressions into a dict, asserting that keys are unique."""
    pairs = df.selectExpr(key, value).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_written(directory: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including those of old table versions."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str | Path) -> None:
    """Assert that the columns, types and rows match the result of the named SQL statement."""
    with duckdb.connect() as conn:
        for table in schemas.INPUTS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        conn.execute(f"CREATE TABLE expected AS {build_statement(name)}")
        conn.register("actual", actual)
        columns, expected_columns = (
            [column[:2] for column in conn.sql(f"DESCRIBE {table}").fetchall()]
            for table in ("actual", "expected")
        )
        assert columns == expected_columns
        select_list = ", ".join(
            f'"{n}"::FLOAT' if dtype == "DOUBLE" else f'"{n}"' for n, dtype in columns
        )
        missing, unexpected = (
            conn.sql(
                f"SELECT {select_list} FROM {a} EXCEPT ALL SELECT {select_list} FROM {b}"
            ).fetchall()
            for a, b in (("expected", "actual"), ("actual", "expected"))
        )
        assert (missing, unexpected) == ([], [])


def parse_csv_record(text, columns):
    """Parse one record using Python's CSV reader and standard types, or return None if it is malformed."""
    parsers = {
        "BIGINT": int,
        "INT": int,
        "STRING": str,
        "BOOLEAN": lambda text: json.loads(text.lower()),
    }
    parsers |= {
        "DATE": date.fromisoformat,
        schemas.TIMESTAMP_TYPE: datetime.fromisoformat,
    }
    fields = next(csv.reader([text], skipinitialspace=True), [])
    fields = [
        field if f'"{field.replace('"', '""')}"' in text else field.strip(" ")
        for field in fields
    ]
    try:
        record = tuple(
            (
                None
                if field in ("", "NULL", "null")
                else parsers.get(dtype, Decimal)(field)
            )
            for field, dtype in zip(fields, columns.values(), strict=True)
        )
    except (ValueError, ArithmeticError):
        return None
    return None if record[0] is None or text.count('"') % 2 else record


@contextmanager
def stop_before_publishing(name: str):
    """Simulate a job crash just before the named table is published, and assert that the block fails."""
    original_publish = TableVersion.publish

    def publish_or_raise(version: TableVersion, **metadata) -> TableVersion:
        if version.table.location.endswith(f"/dev/{name}"):
            raise InterruptedError("stopped by the test")
        return original_publish(version, **metadata)

    with patch.object(TableVersion, "publish", publish_or_raise):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


class Business:
    """Minimal source data that passes every quality check, for tests to extend with their own scenarios."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.rows["country_region"] = [
            dict(country="XA", region="North", currency_code="QAZ")
        ]
        self.rows["order_channel_map"] = [
            dict(
                channel_code="APP",
                channel_name="Phone app",
                is_digital=True,
                channel_group="Remote",
            )
        ]
        self.rows["loyalty_tier_benefit"] = [
            dict(
                loyalty_tier=tier,
                tier_rank=rank,
                discount_pct=Decimal(rank) / 100,
                free_delivery=False,
            )
            for rank, tier in enumerate(["BRONZE", "GOLD"], start=1)
        ]
        created_at = march(-30)
        self.write(
            "raw_location",
            1,
            created_at,
            location_name="Quay",
            city="Ashby",
            country="XA",
        )
        self.write(
            "raw_truck",
            1,
            created_at,
            truck_name="Ladle",
            truck_status="ACTIVE",
            updated_at=created_at,
        )
        self.write(
            "raw_menu_item",
            1,
            created_at,
            item_name="Pie",
            cost_of_goods_usd=1,
            sale_price_usd=5,
        )
        self.customer(
            1,
            created_at,
            first_name="Ona",
            last_name="Tull",
            city="Ashby",
            loyalty_tier="BRONZE",
        )

    def write(self, feed: str, key: int, loaded_at: datetime, **values) -> None:
        """Append a CDC insert, or an update that carries forward the values of unspecified columns."""
        id_column = schemas.id_column(feed)
        history = [row for row in self.rows[feed] if row[id_column] == key]
        is_live = bool(history) and history[-1]["_op"] != "D"
        cdc_metadata = dict(
            _op="U" if is_live else "I",
            _seq=len(self.rows[feed]),
            _committed_at=loaded_at,
        )
        previous_values = history[-1] if is_live and values.get("_op") != "D" else {}
        self.rows[feed].append(
            {
                **previous_values,
                id_column: key,
                "_loaded_at": loaded_at,
                **cdc_metadata,
                **values,
            }
        )

    def delete(self, feed: str, key: int, loaded_at: datetime) -> None:
        self.write(feed, key, loaded_at, _op="D")

    def customer(self, key: int, loaded_at: datetime, **values) -> None:
        self.write("raw_customer", key, loaded_at, **values)

    def header(self, key: int, loaded_at: datetime, **values) -> None:
        self.write("raw_order_header", key, loaded_at, **values)

    def line(self, key: int, loaded_at: datetime, **values) -> None:
        self.write("raw_order_line", key, loaded_at, **values)

    def sale(
        self,
        key: int,
        sold_at: datetime | None,
        loaded_at: datetime,
        **header_overrides,
    ) -> None:
        """Add an order for one pie at 5.00, using `key` as both the order id and the line id."""
        defaults = dict(
            truck_id=1,
            customer_id=1,
            location_id=1,
            order_channel="APP",
            order_status="COMPLETED",
        )
        self.header(key, loaded_at, order_ts=sold_at, **defaults | header_overrides)
        line_values = dict(
            order_id=key, menu_item_id=1, line_number=1, quantity=1, unit_price_usd=5
        )
        self.line(
            key,
            loaded_at,
            **line_values,
            _committed_at=header_overrides.get("_committed_at", loaded_at),
        )

    def churn_customers(self, seed: int, changes: int = 500) -> None:
        """Add random customer changes covering ties, run-time boundaries, nulls, duplicates, deletes and a hot key."""
        rng = random.Random(seed)
        for _ in range(changes):
            key = 1 if rng.random() < 1 / 3 else rng.randrange(2, 40)
            loaded_at = march(rng.randrange(1, 12), rng.choice([2.5, 6, 6, 6, 7, 15]))
            loaded_at += timedelta(seconds=rng.choice([0, 0, 0.5, 10, 20, 30, 60]))
            if rng.random() < 0.15:
                self.delete("raw_customer", key, loaded_at)
            else:
                city = rng.choice(["Ashby", "ashby ", None])
                phone = rng.choice(["1", "2"])
                self.customer(key, loaded_at, city=city, phone=phone)
        self.rows["raw_customer"] += rng.sample(
            self.rows["raw_customer"], changes // 10
        )

    def table(self, name: str) -> pa.Table:
        schema = to_arrow_schema(StructType.fromDDL(schemas.get_ddl(name)))
        return pa.Table.from_pylist(self.rows[name], schema)

    def sources(self, spark: SparkSession, data_dir: Path) -> Sources:
        """Write all input tables to `data_dir` as Parquet and return a `Sources` that reads them."""
        data_dir.mkdir(exist_ok=True)
        for name in schemas.INPUTS:
            pq.write_table(self.table(name), data_dir / f"{name}.parquet")
        return Sources(spark, str(data_dir))
