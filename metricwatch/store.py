"""Tables that jobs publish under one folder, without ever changing what is there.

Every write goes to a new folder. A table becomes visible when a row naming its folder is added to
the list of published parts; readers take the latest folder of each part. So a rerun replaces a part,
a job that fails half way changes nothing, and results read earlier stay readable. Tables that
grow, such as an outbox or the log of a stream, publish one part for each run or batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WHOLE = ""  # part of a table that each run replaces
MERGED = "merged-"  # begins the names of parts that compacting makes
LIST_SCHEMA = "part string, folder string, replaces array<string>, published_at long"


class Store:
    """The published tables below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _published(self, name: str) -> list:
        """Current (part, folder, ...) rows of a table, oldest first."""
        try:
            rows = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.root}/published/{name}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        latest = {r.part: r for r in sorted(rows, key=lambda r: (r.published_at, r.folder))}
        gone = {folder for r in rows for folder in r.replaces}
        return [r for r in latest.values() if r.folder not in gone]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f) for f in folders])

    def publish(self, name: str, df: DataFrame, part: str = WHOLE, *, split: Sequence[str] = (),
                replaces: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a part of table ``name`` and read it back.

        It takes the place of an earlier part of that name and of the folders in ``replaces``. With
        ``split``, each value of these columns gets a folder of its own.
        """
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        (df.write.partitionBy(*split) if split else df.write).parquet(folder)
        row = [(part, folder, list(replaces), time.time_ns())]
        self.spark.createDataFrame(row, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/published/{name}")
        return self.spark.read.parquet(folder)

    def read(self, name: str) -> DataFrame | None:
        """All current parts of a table, or None before the first is published."""
        rows = self._published(name)
        return self._read([r.folder for r in rows]) if rows else None

    def compact(self, name: str, combine: Callable[[DataFrame], DataFrame], done: Callable[[str], bool],
                least: int = 32) -> None:
        """Merge the parts that are ``done`` into one, once there are ``least`` of them."""
        folders = [r.folder for r in self._published(name) if done(r.part)]
        if len(folders) >= least:
            self.publish(name, combine(self._read(folders)), MERGED + uuid.uuid4().hex, replaces=folders)
