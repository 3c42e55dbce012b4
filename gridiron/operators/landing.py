"""Landing semantics: current versions, exact repeats, and upserts into stores.

Landed tables receive exact repeats and corrected re-sends.  The *current*
version of a record is the landing with the greatest ``landed_at``; landings
tied on (key, landed_at) are identical, so any one of them may be kept.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridiron.session import shared_dir
from gridiron.sources.tables import require_columns

# Landings that one task sorts and writes to one file of a stored table.
ROWS_PER_FILE = 500_000


def latest_landing(df: DataFrame, key: str | Sequence[str], order: str = "landed_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``row_number() == 1`` over a key-partitioned window; Spark plans a
    per-partition group limit below the shuffle, so superseded landings are
    dropped map-side before they are exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return (df.withColumn("_landing_rank", F.row_number().over(w))
              .where(F.col("_landing_rank") == 1)
              .drop("_landing_rank"))


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of those equal in ``keys``, which are exact repeats of each other.

    Only the keys and the columns that are used later are shuffled.
    """
    return df.dropDuplicates(list(keys))


def store_path(spark: SparkSession, root: str, name: str) -> str:
    """Default location of a stored table derived from a landing root.

    Stores live under the cluster's shared checkpoint folder, keyed by the
    landing root so that two roots never share one current table.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "gridiron", "stores", tag, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath) and len(fs.listStatus(jpath)) > 0


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Read a stored table with its declared schema (partition values get the
    declared types back); None when nothing has been stored yet."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    Files are staged and moved into place when the job commits, so a failed
    write leaves earlier partitions intact and never a partial partition.
    A rebalance on the partition columns lets adaptive execution gather each
    partition's rows into few right-sized files (splitting a hot partition
    across tasks) instead of one small file per task and partition.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stage(spark: SparkSession, df: DataFrame, store: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new staging folder beside ``store`` and read it back.

    This cuts the lineage to the stored files (so a later overwrite of the
    store never reads what it replaces) and keeps the rows safe in the shared
    folder if an executor is lost.  The caller removes the folder with
    :func:`drop_stage` once the store is written.
    """
    folder = f"{store.rstrip('/')}__staging/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def drop_stage(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder made by :func:`stage` in this run."""
    jpath, fs = _fs(spark, folder)
    fs.delete(jpath, True)


def touched_partitions(stored: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows of ``stored`` in partitions that ``batch`` has rows for.

    The batch's partition values become a filter on the partition columns alone, so
    the scan lists and reads those partitions only.  There are as many values as
    folders that will be written.
    """
    name = F.to_json(F.struct(*partition_by))
    touched = [row[0] for row in batch.select(name).distinct().collect()]
    return stored.where(name.isin(touched))


def _stay_in_partition(landings: DataFrame, keys: Sequence[str], partition_by: Sequence[str]) -> bool:
    """Whether all landings of each key have the same partition values; shuffles keys and one hash."""
    place = F.xxhash64(*[x for c in partition_by for x in (F.isnull(c), F.col(c))])
    places = landings.select(*keys, place.alias("_place")).groupBy(*keys).agg(
        F.min("_place").alias("least"), F.max("_place").alias("greatest"))
    return places.where(F.col("least") != F.col("greatest")).isEmpty()


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str | Sequence[str],
           partition_by: Sequence[str], schema: StructType, order: str = "landed_at") -> DataFrame:
    """Merge ``batch`` into the stored table at ``path``; the latest landing per
    key wins.  Only partitions that receive rows are read and rewritten.

    A record's partition values must not change between its landings (plays
    and games keep their season, season type and week).  Rerunning the same
    batch, or rerunning after a failed write, yields the same table: a
    failed job leaves the stored partitions as they were.

    Whole rows are shuffled once: by partition and a share of the keys, so that the
    latest landings are found where their files are written.
    """
    keys = [key] if isinstance(key, str) else list(key)
    require_columns(batch, [*keys, *partition_by, order], "landed batch")
    names = schema.fieldNames()
    landings = batch.select(*names)
    stored = read_store(spark, path, schema)
    if stored is not None:
        landings = touched_partitions(stored, batch, partition_by).unionByName(landings)
    # Dynamic overwrite stages the new files and swaps partitions in at
    # job commit, after every task has finished reading the old ones.
    if _stay_in_partition(landings, keys, partition_by):
        largest = landings.groupBy(*partition_by).count().agg(F.max("count")).first()[0] or 0
        share = F.pmod(F.xxhash64(*keys), F.lit(1 + largest // ROWS_PER_FILE))
        placed = landings.withColumn("_share", share).repartition(*partition_by, "_share")
        current = latest_landing(placed, [*partition_by, "_share", *keys], order).drop("_share")
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_by).parquet(path))
    else:
        write_partitions(latest_landing(landings, keys, order), path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*names)
