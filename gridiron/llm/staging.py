"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage and outlives a lost executor.  Only tables
staged here in the same run are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.session import fresh_dir

#: Most rows of a few numbers each that a join may send to every executor.
BROADCAST_ROWS = 1_000_000


class Stage:
    """A DataFrame written to the shared folder, by columns of few values if
    given, and read back."""

    def __init__(self, df: DataFrame, name: str, *partition_by: str):
        spark: SparkSession = df.sparkSession
        self.path = fresh_dir(spark, name)
        df.write.partitionBy(*partition_by).parquet(self.path)
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Remove the table; nothing may read it any more."""
        sc = self.df.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_checked(stage: Stage, df: DataFrame | None = None, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The staged table of narrow rows, or ``df`` made from it, marked for
    broadcast if the table has no more than ``rows``.

    A larger table joins by a shuffle with the same result.
    """
    df = stage.df if df is None else df
    return F.broadcast(df) if stage.df.count() <= rows else df
