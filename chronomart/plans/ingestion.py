"""Raw layer ingestion of landed CSV files, lookup files and daily CDC batches."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.clock import DAILY_RUN_HOUR, in_time_range
from chronomart.functions.keys import month_key
from chronomart.operators.changes import current_rows, summarize_daily_batches
from chronomart.operators.joins import join_lookup
from chronomart.session import map_concurrently, run_concurrently, union_all
from chronomart.sources import schemas
from chronomart.sources.csv_records import parse_records
from chronomart.sources.feeds import Sources, get_final_daily_run
from chronomart.sources.lookup_files import read_lookup
from chronomart.storage.merge import compact_version, stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.warehouse import Warehouse


def load_month_partition() -> Column:
    """Return the partition expression for raw tables: the month in which a row was loaded."""
    return month_key("_loaded_at")


def load_csv(lines: DataFrame, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Append one source's landed files to its raw table and return the status of every file so far.

    `lines` holds (file_name, line_no, line_text). Files are matched by prefix, e.g. `truck/` for
    raw_truck. A file with any bad record is rejected entirely and retried by the next load; its bad
    records go to the audit table `<table_name>_bad_records`. No file is loaded twice.

    Loads are numbered, and the table metadata records the last one published. Audit rows from a load
    that stopped before publishing are therefore ignored, then overwritten by the next attempt.
    """
    table = warehouse[table_name]
    file_audit = warehouse.audit(f"{table_name}_files")
    current = table.current()
    folders, notes = (
        (compact_version(current, load_month_partition()).folders, current.notes)
        if current
        else ((), {})
    )
    load_id = notes.get("csv_load", 0) + 1
    source = table_name.removeprefix("raw_")
    pending_lines = lines.where(F.col("file_name").startswith(f"{source}/"))
    reports = []
    if file_audit.current() is not None:
        reports.append(
            file_audit.read()
            .where(f"status = 'loaded' AND run_id < {load_id}")
            .drop("run_id")
        )
        pending_lines = _filter_lines_by_files(pending_lines, reports[0], "left_anti")

    records = materialize(
        parse_records(pending_lines, schemas.RECORDS[table_name]).withColumns(
            {
                "problem": F.expr("if(line_no = 1, NULL, problem)"),
                "line_text": F.expr("if(problem IS NULL, NULL, line_text)"),
            }
        )
    )
    bad_records = records.where("problem IS NOT NULL").select(*lines.columns, "problem")
    file_status, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.record(
            f"{table_name}_files", load_id, _summarize_file_status(records, source)
        ),
        lambda: warehouse.record(f"{table_name}_bad_records", load_id, bad_records),
    )
    valid = _filter_lines_by_files(
        records.where("line_no <> 1"),
        file_status.where("status = 'refused'"),
        "left_anti",
    )
    table.stage(
        valid.select(*schemas.RECORDS[table_name]), keep=folders, **notes
    ).publish(csv_load=load_id)
    return union_all([*reports, file_status])


def _filter_lines_by_files(lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        lines, files.select("file_name"), "file_name", spread_by="line_no", how=how
    )


def _summarize_file_status(records: DataFrame, source: str) -> DataFrame:
    counts = records.groupBy("file_name").agg(
        F.expr("count_if(line_no <> 1) AS records"),
        F.expr("count(problem) AS bad_records"),
    )
    return counts.selectExpr(
        "file_name",
        f"'{source}' AS source",
        "records",
        "bad_records",
        "if(bad_records = 0, 'loaded', 'refused') AS status",
        "if(bad_records = 0, records, 0) AS rows_loaded",
    )


def load_lookups(
    folder: str,
    warehouse: Warehouse,
    table_names: Sequence[str] = tuple(schemas.LOOKUPS),
) -> dict[str, DataFrame]:
    """Overwrite each lookup table from its CSV file in `folder` and return the stored tables."""

    def load_lookup(table_name: str) -> DataFrame:
        return (
            warehouse[table_name]
            .replace(read_lookup(warehouse.spark, folder, table_name))
            .read()
        )

    return dict(
        zip(table_names, map_concurrently(warehouse.spark, load_lookup, table_names))
    )


def apply_changes(
    sources: Sources, warehouse: Warehouse, feed: str, through: date | None = None
) -> DataFrame:
    """Merge CDC batches into a keyed raw table, up to the `through` date or the end of the feed.

    Batches that were already applied are skipped, and the rest are applied in a single merge.
    Returns a summary of every batch so far, from the audit table `<feed>_batches`.
    """
    table = warehouse[feed]
    key = schemas.id_column(feed)
    audit_name = f"{feed}_batches"
    current = table.current()
    applied_through = current.time_note("applied_through") if current else None
    cutoff = (
        datetime.combine(through, time(DAILY_RUN_HOUR))
        if through
        else get_final_daily_run(sources[feed])
    )
    if applied_through is None or (cutoff is not None and cutoff > applied_through):
        changes = sources[feed].where(
            in_time_range("_loaded_at", applied_through, cutoff)
        )
        batch_summary = summarize_daily_batches(
            changes, current and current.read(), key
        )
        merge_id = (table.note("change_merge") or 0) + 1
        merge, _ = run_concurrently(
            sources.spark,
            lambda: stage_merge(
                table,
                current_rows(changes, key),
                key,
                load_month_partition(),
                delete=changes.where("_op = 'D'"),
                verify_keys=False,
            ),
            lambda: warehouse.record(audit_name, merge_id, batch_summary),
        )
        merge.version.publish(applied_through=cutoff, change_merge=merge_id)
    return (
        warehouse.audit(audit_name)
        .read()
        .selectExpr(f"'{feed}' AS source_table", "* EXCEPT (run_id)")
    )
