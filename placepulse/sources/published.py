"""Result tables that later jobs find by name.

Every run writes its tables to new folders and only then enters them in an
index, all at once. A reader takes the newest entry of a name. A run that fails
before it is done therefore changes nothing, and a table being read is never
overwritten. Old versions stay until somebody clears the folder.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.sources.sinks import write_table

def published_root(spark: SparkSession) -> str:
    """The folder of published tables, under the warehouse folder that all sessions share."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "published-tables")


class Publication:
    """Tables of one run, which become visible together."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or published_root(spark)
        self.run = uuid.uuid4().hex[:12]
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back; it is not visible by its name yet."""
        path = os.path.join(self.root, name, self.run)
        written = write_table(df, path)
        self.paths[name] = path
        return written

    def finish(self) -> None:
        """Make all tables of the run the current ones of their names."""
        now = time.time_ns()
        rows = [(name, path, now) for name, path in self.paths.items()]
        # One file: either all names change or none.
        index = self.spark.createDataFrame(rows, "name string, path string, published long").coalesce(1)
        index.write.mode("append").parquet(os.path.join(self.root, "index"))


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The current version of a published table; an unknown name is an error."""
    index = spark.read.parquet(os.path.join(root or published_root(spark), "index"))
    newest = index.where(F.col("name") == name).agg(F.max_by("path", F.struct("published", "path")).alias("path")).first()
    if newest["path"] is None:
        raise KeyError(f"no table named {name!r} has been published")
    return spark.read.parquet(newest["path"])
