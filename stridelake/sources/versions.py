"""Tables stored in versions, so that a run which dies leaves the last whole one in place.

A run writes the partitions it changes into new folders, `<path>/data/<table>/<run>/part=<value>`,
and then switches to all of them at once by appending a single small file to `<path>/switches`. Every
partition is read from the folder that the newest switch names for it. Nothing that a version names
is ever overwritten, so readers of earlier versions are not disturbed, and what no version names can
be cleared away by hand. One run at a time may write; a run that finds another's switch stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.sources.tables import stored_table

_SWITCH = "version long, table string, part string, run string"


class Staged(NamedTuple):
    """Written partitions of one table that no version names yet."""

    table: str
    run: str
    parts: list[str]


class VersionedTables:
    """The tables below one folder, as the version that was newest when this object was made has them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.version, self._runs = 0, {}
        switches = stored_table(spark, f"{self.path}/switches")
        if switches is not None:
            newest = switches.groupBy("table", "part").agg(F.max(F.struct("version", "run")).alias("at"))
            for row in newest.collect():  # a row per stored partition
                self._runs.setdefault(row.table, {})[row.part] = row["at"]["run"]
                self.version = max(self.version, row["at"]["version"])

    def parts(self, table: str) -> list[str]:
        """The stored partitions of `table`."""
        return sorted(self._runs.get(table, {}))

    def read(self, table: str, parts: Iterable[str] | None = None, staged: Staged | None = None) -> DataFrame | None:
        """`table`, or only its given partitions, with those in `staged` in place of the stored ones.

        None if none of the partitions exists.
        """
        runs = {**self._runs.get(table, {}), **({p: staged.run for p in staged.parts} if staged else {})}
        wanted = runs if parts is None else set(parts) & set(runs)
        folders = [f"{self.path}/data/{table}/{runs[p]}/part={p}" for p in sorted(wanted)]
        return self.spark.read.parquet(*folders) if folders else None

    def stage(self, table: str, rows: DataFrame, part: Column) -> Staged:
        """Write all rows of the partitions that `rows` touches; `part` names each row's partition."""
        run = uuid.uuid4().hex
        folder = f"{self.path}/data/{table}/{run}"
        # Rebalancing splits large partitions over several files and keeps small ones in one.
        placed = rows.withColumn("part", part)
        placed.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        found = []
        if stored_table(self.spark, folder) is not None:
            found = self.spark.read.schema(placed.schema).parquet(folder).select("part").distinct().collect()
        return Staged(table, run, sorted(row.part for row in found))

    def switch(self, staged: Iterable[Staged]) -> VersionedTables:
        """Make the staged partitions part of a new version, all in one step, and return that version."""
        rows = [(self.version + 1, s.table, part, s.run) for s in staged for part in s.parts]
        if not rows:
            return self
        if VersionedTables(self.spark, self.path).version != self.version:
            raise RuntimeError(f"another run changed {self.path} meanwhile; start again from its version")
        self.spark.createDataFrame(rows, _SWITCH).coalesce(1).write.mode("append").parquet(f"{self.path}/switches")
        return VersionedTables(self.spark, self.path)
