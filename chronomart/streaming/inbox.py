"""Read feeds as Parquet file streams and replay stored feeds through them."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronomart import defaults
from chronomart.functions.clock import in_time_range
from chronomart.session import map_concurrently, union_all
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.storage.warehouse import Warehouse


class StreamJob(Protocol):
    """A streaming job that maintains the warehouse table `name` from its input `feeds`."""

    name: str
    feeds: Sequence[str]
    warehouse: Warehouse

    def apply(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        """Process one micro-batch, given as a mapping from feed name to new rows."""

    def read(self) -> DataFrame:
        """Read the current output table."""


def start(
    job: StreamJob,
    inbox_dir: str,
    *,
    trigger_interval: str | None = None,
    max_files_per_batch: int = 1000,
) -> StreamingQuery:
    """Start or resume a job on the files that arrive in `<inbox_dir>/<feed>/`.

    The query polls at `trigger_interval`, e.g. "5 minutes". If unset, it processes all available data and stops.
    """
    spark = job.warehouse.spark
    streams = (
        spark.readStream.schema(schemas.get_ddl(feed))
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(f"{inbox_dir}/{feed}")
        .withColumn("_feed", F.lit(feed))
        for feed in job.feeds
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = {
            feed: batch_df.where(f"_feed = '{feed}'").select(*schemas.FEEDS[feed])
            for feed in job.feeds
        }
        job.apply(batch, batch_id)

    return (
        union_all(streams, allow_missing=True)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", job.warehouse.path(f"streams/{job.name}"))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def replay(
    job: StreamJob,
    sources: Sources,
    cutoffs: Sequence[datetime | None] = defaults.LOAD_RUNS,
) -> DataFrame:
    """Backfill a job from stored feeds and return its output table.

    Feed rows are replayed unchanged, split into windows at the arrival-time `cutoffs`. The job processes
    each window, stops, and resumes from its checkpoint for the next.
    """
    inbox_dir = job.warehouse.path(f"inbox/{job.name}")

    def write_to_inbox(
        feed_window: tuple[str, datetime | None, datetime | None],
    ) -> None:
        feed, window_start, window_end = feed_window
        window_df = sources[feed].where(
            in_time_range(schemas.arrival_column(feed), window_start, window_end)
        )
        window_df.write.mode("append").parquet(f"{inbox_dir}/{feed}")

    for window in pairwise([None, *cutoffs]):
        map_concurrently(
            sources.spark, write_to_inbox, [(feed, *window) for feed in job.feeds]
        )
        start(job, inbox_dir).awaitTermination()
    return job.read()
