"""Warehouse tables whose rows are inserted or replaced by key, batch by batch.

A batch only adds the rows that it changes, so its cost does not depend on the size of the table.
The table itself is a catalog view with the newest row of each key.  Once the changes of many batches
lie side by side they are merged into one version with one row a key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.sources.warehouse import Warehouse

BATCH = "batch_id"


@dataclass(frozen=True)
class UpsertTable:
    """A table ``layer.name`` with one row for each value of ``key``; NULL is a value like any other."""

    layer: str
    name: str
    key: str

    @property
    def changes(self) -> str:
        """Name of the stored table of changes."""
        return f"{self.name}_changes"

    def create(self, warehouse: Warehouse, schema: StructType) -> None:
        """Create the table without rows, unless it exists, and publish its view."""
        if not warehouse.versions(self.layer, self.changes):
            columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
            warehouse.declare_table(self.layer, self.changes, [*columns, (BATCH, "bigint")])
        others = ", ".join(f"`{c}`" for c in schema.names if c != self.key)
        newest = f"SELECT `{self.key}`, max_by(struct({others}), {BATCH}) AS newest FROM {warehouse.qualified(self.layer, self.changes)} GROUP BY `{self.key}`"
        warehouse.publish_view(self.layer, self.name, f"SELECT `{self.key}`, newest.* FROM ({newest})")

    def merge(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows``, at most one for each key.

        Higher batch numbers win, and a batch that is given again changes nothing.
        """
        changed = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        version = warehouse.stage(changed, self.layer, self.changes, adds=True)
        if version.counts["rows"]:
            warehouse.commit([version])
        if warehouse.is_scattered(self.layer, self.changes):
            stored = warehouse.read(self.layer, self.changes)
            others = [c for c in stored.columns if c not in (self.key, BATCH)]
            newest = stored.groupBy(self.key).agg(F.max_by(F.struct(*others), BATCH).alias("_row"), F.max(BATCH).alias(BATCH))
            merged = newest.select(self.key, "_row.*", BATCH)
            warehouse.commit([warehouse.stage(merged, self.layer, self.changes)])
