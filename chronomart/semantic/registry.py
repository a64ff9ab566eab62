"""Registry of metric models, persisted as a warehouse table."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.semantic.model import MEMBER_TYPES, MetricModel, UnresolvedNameError
from chronomart.session import create_literal_df
from chronomart.storage.warehouse import Warehouse

_SCHEMA = "model_name STRING, comment STRING, definition STRING"


class ModelRegistry:
    """Publishes, lists, describes and drops the metric models of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table = warehouse["metric_models"]

    def publish(self, model: MetricModel) -> None:
        """Upsert a model by name."""
        entry = (model.name, model.comment, json.dumps(model.to_dict()))
        self._table.replace(
            self._without(model.name).union(
                create_literal_df(self._spark, [entry], _SCHEMA)
            )
        )

    def drop(self, name: str) -> None:
        """Remove a model from the registry if it exists. The underlying marts are not dropped."""
        self._table.replace(self._without(name))

    def show(self) -> DataFrame:
        """Return the name and comment of each published model."""
        return self._entries().drop("definition")

    def load(self, name: str) -> MetricModel:
        """Load a published model by name."""
        entry = self._entries().where(F.col("model_name") == name).first()
        if entry is None:
            raise UnresolvedNameError(f"no model is called {name!r}")
        return MetricModel.from_dict(json.loads(entry.definition))

    def describe(self, name: str) -> DataFrame:
        """Return one row per table, relationship, fact, dimension and metric of a published model."""
        model, rows = self.load(name), []
        for kind in MEMBER_TYPES:
            for member in getattr(model, kind):
                details = asdict(member)
                common_values = [
                    details.pop(field) for field in ("name", "synonyms", "comment")
                ]
                rows.append(
                    (kind.removesuffix("s"), *common_values, json.dumps(details))
                )
        schema = "kind STRING, name STRING, synonyms ARRAY<STRING>, comment STRING, definition STRING"
        return create_literal_df(self._spark, rows, schema)

    def _entries(self) -> DataFrame:
        current_version = self._table.current()
        return (
            current_version.read()
            if current_version
            else create_literal_df(self._spark, [], _SCHEMA)
        )

    def _without(self, name: str) -> DataFrame:
        return self._entries().where(F.col("model_name") != name)
