"""Access to the warehouse tables of one target environment, such as dev or prod."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.storage.scratch import new_scratch_path
from chronomart.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The tables under `<root>/<target>`. Targets share code but are otherwise isolated."""

    spark: SparkSession
    root: str
    target: str = "dev"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a table or other folder in this target."""
        return f"{self.root.rstrip('/')}/{self.target}/{name}"

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def audit(self, name: str) -> Table:
        """Return the audit table of a check or job, partitioned by run."""
        return self[f"audit/{name}"]

    def record(self, name: str, run_id: int, results_df: DataFrame) -> DataFrame:
        """Write and return a run's audit results, overwriting any earlier results for that run."""
        audit_df = results_df.withColumn("run_id", F.lit(run_id).cast("bigint"))
        return self.audit(name).replace_part(str(run_id), audit_df).drop("run_id")

    def recorded(self, name: str, run_id: int) -> DataFrame | None:
        """Read a run's audit results, or return None if none were recorded."""
        current = self.audit(name).current()
        if current is None or str(run_id) not in current.parts:
            return None
        return current.read([str(run_id)]).drop("run_id")
