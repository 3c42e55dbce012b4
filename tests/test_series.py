"""Block-split series operators against whole-group windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridiron.operators.series import next_in_order, next_non_null, running_total


def _rows():
    # Groups with gaps (empty blocks), repeated leading order values broken by
    # a second column, nulls in the value, and a one-row group.
    rows = []
    for g in (1, 2):
        for d in range(0, 30, g + 1):
            for p in range(3):
                v = float(d * 10 + p) if (d + p) % 4 else None
                rows.append((g, d, p, v))
    rows.append((3, 5, 0, None))
    rows.append((4, 7, 1, 2.5))
    return rows


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_next_in_order_with_a_composite_order(spark):
    df = spark.createDataFrame(_rows(), "g long, d long, p long, v double")
    got = next_in_order(df, ["g"], ["d", "p"], ["v", "p"], block=4).select(
        "g", "d", "p", "next_v", "next_p")
    w = Window.partitionBy("g").orderBy("d", "p")
    want = df.select("g", "d", "p", F.lead("v").over(w).alias("next_v"),
                     F.lead("p").over(w).alias("next_p"))
    assert _sorted(got) == _sorted(want)


def test_next_non_null_matches_a_whole_group_window(spark):
    df = spark.createDataFrame(_rows(), "g long, d long, p long, v double")
    got = next_non_null(df, ["g"], ["d", "p"], "v", "nv", block=4).select("g", "d", "p", "nv")
    w = Window.partitionBy("g").orderBy("d", "p").rowsBetween(Window.currentRow,
                                                              Window.unboundedFollowing)
    want = df.select("g", "d", "p", F.first("v", ignorenulls=True).over(w).alias("nv"))
    assert _sorted(got) == _sorted(want)


def test_next_non_null_carries_structs(spark):
    df = spark.createDataFrame(_rows(), "g long, d long, p long, v double").withColumn(
        "s", F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("x"), F.col("p").alias("y"))))
    got = next_non_null(df, ["g"], ["d", "p"], "s", "ns", block=8).select("g", "d", "p", "ns")
    w = Window.partitionBy("g").orderBy("d", "p").rowsBetween(Window.currentRow,
                                                              Window.unboundedFollowing)
    want = df.select("g", "d", "p", F.first("s", ignorenulls=True).over(w).alias("ns"))
    assert _sorted(got) == _sorted(want)


def test_running_total_matches_a_whole_group_window(spark):
    df = spark.createDataFrame(_rows(), "g long, d long, p long, v double")
    block = F.floor(F.col("d") / 4)
    for include in (True, False):
        got = running_total(df, ["g"], ["d", "p"], "v", "t", block, include_current=include)
        end = Window.currentRow if include else -1
        w = Window.partitionBy("g").orderBy("d", "p").rowsBetween(Window.unboundedPreceding, end)
        want = df.select("g", "d", "p", F.coalesce(F.sum("v").over(w), F.lit(0.0)).alias("t"))
        got_rows = {(r.g, r.d, r.p): r.t for r in got.collect()}
        want_rows = {(r.g, r.d, r.p): r.t for r in want.collect()}
        assert got_rows.keys() == want_rows.keys()
        for k, v in want_rows.items():
            assert abs(got_rows[k] - v) < 1e-9, (include, k)
