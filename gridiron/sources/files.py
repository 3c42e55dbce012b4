"""Writing and reading datasets of landed tables.

Datasets are Parquet folders partitioned by their landing keys (season,
season type, week).  Writes replace only the partitions present in the new
data; Spark stages the files and moves each partition into place when the
job commits, so a failed write never leaves a partial partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridiron.operators.landing import write_partitions

WEEKLY_PARTITIONS = ("season", "season_type", "week")


def write_dataset(df: DataFrame, path: str,
                  partition_by: Sequence[str] = WEEKLY_PARTITIONS) -> None:
    """Persist ``df`` partitioned by ``partition_by``, replacing earlier copies
    of exactly the partitions it contains."""
    write_partitions(df, path, partition_by)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned dataset back with its declared schema: partition
    values return to their columns with their declared types and order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name, keeping duplicates; a column missing from
    a batch is null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def read_batches(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Stack Parquet batches whose columns drift (missing or reordered columns)
    in one multi-path scan, matched by name against the declared schema."""
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


# Timestamps in JSON keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_json_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = WEEKLY_PARTITIONS) -> None:
    """Persist ``df`` as gzipped JSON lines for other tools, in a folder for each value
    of ``partition_by``, replacing an earlier copy.

    The records repeat the folder's values, since a folder name can't tell an
    empty text from null.
    """
    folders = {f"by_{c}": F.col(c) for c in partition_by}
    (df.withColumns(folders).hint("rebalance", *folders).write.mode("overwrite").options(**JSON_OPTIONS)
       .partitionBy(*folders).json(path, compression="gzip"))


def read_json_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset of :func:`write_json_dataset` back with its declared schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS, recursiveFileLookup=True).json(path)
