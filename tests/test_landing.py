import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from gridiron.plans import landing_sql as S
from gridiron.plans import profiles, profiles_sql
from gridiron.sources.files import read_json_dataset, write_json_dataset
from gridiron.testing import assert_matches_sql


def test_upsert_newer_landing_wins_and_older_does_not_replace(spark, scratch):
    from gridiron.operators.landing import upsert
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("id bigint, season bigint, v string, landed_at timestamp")
    t0, t1, t2 = (dt.datetime(2020, 1, d) for d in (1, 2, 3))
    store = f"{scratch}/store"
    upsert(spark, spark.createDataFrame([(1, 2019, "a", t1), (2, 2019, "b", t1)], schema),
           store, "id", ["season"], schema)
    upsert(spark, spark.createDataFrame([(1, 2019, "old", t0), (2, 2019, "new", t2),
                                         (3, 2020, "c", t0)], schema),
           store, "id", ["season"], schema)
    got = sorted((r.id, r.v) for r in spark.read.schema(schema).parquet(store).collect())
    assert got == [(1, "a"), (2, "new"), (3, "c")]


def test_team_profiles_by_season_sql(spark, sf001):
    assert_matches_sql(profiles.team_profiles_by_season(spark, sf001), sf001,
                       profiles_sql.TEAM_PROFILES_BY_SEASON_SQL)


def test_upsert_reads_touched_partitions_only(spark, scratch):
    from gridiron.operators.landing import touched_partitions
    rows = [(i, 2010 + i, "regular" if i % 2 else None, i) for i in range(8)]
    spark.createDataFrame(rows, "id int, season bigint, season_type string, v int").write.partitionBy(
        "season", "season_type").parquet(f"{scratch}/store")
    stored = spark.read.parquet(f"{scratch}/store")
    batch = spark.createDataFrame([(2, 2012, None), (3, 2013, "regular")], "id int, season bigint, season_type string")
    touched = touched_partitions(stored, batch, ["season", "season_type"])
    assert sorted(r.id for r in touched.collect()) == [2, 3]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "DataFilters: []" in plan
    assert len(touched.inputFiles()) == 8 and touched.rdd.getNumPartitions() <= 2


def test_json_dataset_is_compressed(spark, scratch):
    """Plays made up for the test."""
    plays = spark.range(5_000).select(
        "id", F.lit(2019).alias("season"), F.lit("regular").alias("season_type"), F.lit(1).alias("week"),
        F.lit("a run for no gain to the 20").alias("play_text"))
    write_json_dataset(plays, f"{scratch}/plays")
    sizes = [os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(f"{scratch}/plays") for n in names]
    assert 0 < sum(sizes) < 5_000 * 20
    assert sorted(read_json_dataset(spark, f"{scratch}/plays", plays.schema).collect()) == sorted(plays.collect())


def test_upsert_shuffles_whole_rows_once(spark, scratch, monkeypatch):
    """Landings made up for the test."""
    from pyspark.sql import DataFrameWriter

    from gridiron.operators import landing
    ddl = "id bigint, season bigint, v string, landed_at timestamp"
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    plans = []

    def parquet(writer, path, *args, write=DataFrameWriter.parquet, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 10, raising=False)
    schema = spark.createDataFrame([], ddl).schema
    rows = [(i, 2019 + i % 2, version, at) for i in range(100) for version, at in (("old", t1), ("new", t2))]
    for _ in range(2):
        stored = landing.upsert(spark, spark.createDataFrame(rows, ddl), f"{scratch}/store", "id", ["season"], schema)
        assert sorted((r.id, r.season, r.v) for r in stored.collect()) == [(i, 2019 + i % 2, "new") for i in range(100)]
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    # A record that changes its partition within a batch still has one row.
    moved = spark.createDataFrame([(1, None, "old", t1), (1, 2020, "new", t2)], ddl)
    stored = landing.upsert(spark, moved, f"{scratch}/moved", "id", ["season"], schema)
    assert [(r.id, r.season, r.v) for r in stored.collect()] == [(1, 2020, "new")]
