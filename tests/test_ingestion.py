from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from chronomart.plans import ingestion, queries
from chronomart.session import create_literal_df
from chronomart.sources import schemas
from chronomart.sources.csv_records import parse_records
from chronomart.sources.landing import read_landed_lines
from chronomart.sources.lookup_files import write_lookup
from tests.support import (
    Business,
    collect_multiset,
    collect_as_dict,
    march,
    parse_csv_record,
    stop_before_publishing,
)

COLUMNS = {
    "id": "BIGINT",
    "name": "STRING",
    "price": "DECIMAL(4,2)",
    "ok": "BOOLEAN",
    "day": "DATE",
}

# Synthetic test records; the malformed ones are intentionally invalid.
VALID_RECORDS = {
    '1, " a, ""b"" " ,4,TRUE,2024-02-29': (
        1,
        ' a, "b" ',
        Decimal(4),
        True,
        date(2024, 2, 29),
    ),
    '"2",\tx  , -4.500 ,fAlSe,': (2, "\tx ", Decimal("-4.5"), False, None),
    '3.0,"NULL", null ,"",NULL': (3, None, None, None, None),
    "4,Null,,,": (4, "Null", None, None, None),
    '5,6" sub\\,,,': (5, '6" sub\\', None, None, None),
    '6,"' + 'long ""' * 20_000 + '",,,': (6, 'long "' * 20_000, None, None, None),
}
MALFORMED_RECORDS = {
    "": "wrong number of fields",
    "1,a,,,,": "wrong number of fields",
    '1,a,,,"2024': "broken quotes",
    '1,"a"b,,,': "broken quotes",
    "NULL,a,,,": "id is missing",
    "1.5,a,,,": "id is not a valid BIGINT",
    "9223372036854775808,a,,,": "id is not a valid BIGINT",
    "1,a,1.005,,": "price is not a valid DECIMAL(4,2)",
    "1,a,100,,": "price is not a valid DECIMAL(4,2)",
    "1,a,1e1,,": "price is not a valid DECIMAL(4,2)",
    "1,a,,yes,": "ok is not a valid BOOLEAN",
    "1,a,,,2025-02-29": "day is not a valid DATE",
    "1,a,,,2025-2-1": "day is not a valid DATE",
}


def test_parse_records_casts_losslessly_or_reports_error(spark):
    parsed_df = parse_records(
        create_literal_df(
            spark, zip([*VALID_RECORDS, *MALFORMED_RECORDS]), "line_text STRING"
        ),
        COLUMNS,
    )
    rows = {row.line_text: row for row in parsed_df.collect()}
    assert {text: rows[text][1:-1] for text in VALID_RECORDS} == VALID_RECORDS
    assert {
        text: row.problem for text, row in rows.items() if row.problem
    } == MALFORMED_RECORDS


def make_landing_df(spark, **ids_by_file):
    lines = [
        (f"order_line/{name}.csv", line_no, text)
        for name, ids in ids_by_file.items()
        for line_no, text in enumerate(
            ["HEADER", *(f"{i},1,1,1,2,4,2026-03-01 05:00:00" for i in ids)], 1
        )
    ]
    return create_literal_df(spark, lines, schemas.get_ddl("landing_csv"))


def test_files_load_atomically_and_exactly_once_across_failures_and_reruns(
    spark, warehouse
):
    table_name = "raw_order_line"
    report_df = ingestion.load_csv(
        make_landing_df(spark, a=[1, 1], b=[2, "x"], empty=[]), warehouse, table_name
    )
    assert collect_multiset(report_df, "records", "bad_records", "rows_loaded") == {
        (2, 0, 2): 1,
        (2, 1, 0): 1,
        (0, 0, 0): 1,
    }
    assert collect_multiset(
        warehouse.audit(f"{table_name}_bad_records").read(), "line_no"
    ) == {(3,): 1}

    repaired_df = make_landing_df(spark, a=[1, 1], b=[2, 3], empty=[])
    with stop_before_publishing(table_name):
        ingestion.load_csv(repaired_df, warehouse, table_name)
    assert collect_multiset(warehouse[table_name].read(), "order_line_id") == {(1,): 2}
    assert collect_multiset(
        ingestion.load_csv(repaired_df, warehouse, table_name), "status"
    ) == {("loaded",): 3}
    assert collect_multiset(warehouse[table_name].read(), "order_line_id") == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
    }


def test_csv_load_matches_python_reference_parser(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    records_by_file = defaultdict(list)
    for line in pq.read_table(f"{data_dir}/landing_csv.parquet").to_pylist():
        columns = schemas.RECORDS["raw_" + line["file_name"].split("/")[0]]
        records_by_file[line["file_name"]] += [
            parse_csv_record(line["line_text"], columns)
        ] * (line["line_no"] > 1)

    report_df = queries.load_csv_sources(spark, data_dir)
    expected_counts = {
        name: (len(records), records.count(None))
        for name, records in records_by_file.items()
    }
    assert (
        collect_as_dict(report_df, "file_name", "(records, bad_records)")
        == expected_counts
    )
    loaders = {
        "customer/": queries.load_csv_customers,
        "order_line/": queries.load_csv_order_lines,
    }
    for prefix, query in loaders.items():
        valid_files = [
            records
            for name, records in records_by_file.items()
            if name.startswith(prefix) and all(records)
        ]
        assert collect_multiset(query(spark, data_dir)) == Counter(
            record for records in valid_files for record in records
        )


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_blocks):
    (tmp_path / "truck").mkdir()
    (tmp_path / "truck" / "a.csv").write_text(
        "".join(f"{n}\r\n" for n in range(1, 1001))
    )
    expected = Counter(("truck/a.csv", n, str(n)) for n in range(1, 1001))
    assert collect_multiset(read_landed_lines(spark, str(tmp_path))) == expected


def test_lookups_round_trip_through_csv(spark, warehouse, tmp_path):
    rows = [
        ("#a", "", None),
        (" b ", 'say "hi", \\N', "NULL"),
        ("é\t", "two\nlines", "\\"),
        ("", None, None),
    ]
    write_lookup(
        create_literal_df(spark, rows, schemas.get_ddl("country_region")),
        str(tmp_path),
        "country_region",
    )
    lookups = ingestion.load_lookups(str(tmp_path), warehouse, ["country_region"])
    assert collect_multiset(lookups["country_region"]) == Counter(rows)


def test_cdc_batches_apply_to_stored_table_exactly_once(spark, warehouse, tmp_path):
    business = Business()
    business.churn_customers(seed=5)
    sources = business.sources(spark, tmp_path)
    feed = "raw_customer"
    ingestion.apply_changes(sources, warehouse, feed, through=march(5).date())
    with stop_before_publishing(feed):
        ingestion.apply_changes(sources, warehouse, feed, through=march(7).date())
    ingestion.apply_changes(sources, warehouse, feed)
    batches = (
        ingestion.apply_changes(sources, warehouse, feed)
        .orderBy("batch_date")
        .collect()
    )

    expected = collect_multiset(sources.current(feed))
    assert collect_multiset(warehouse[feed].read()) == expected
    assert warehouse[feed].current().number == 2
    assert sum(batch.changes for batch in batches) == len(
        {row["_seq"] for row in business.rows[feed]}
    )
    assert (
        sum(batch.inserted - batch.deleted for batch in batches)
        == batches[-1].rows_after
        == len(expected)
    )
