"""Approximate aggregates that run in bounded memory per task.

* distinct athletes per team and season: DataSketches HLL (``hll_sketch_agg``),
  which keeps exact coupon lists for small sets and a fixed register array
  beyond them;
* PPA quantiles per offense: Greenwald-Khanna summaries (``percentile_approx``);
* heavy offenses: DataSketches frequent items (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.sources.tables import read_table

# log2 of the HLL register count: relative standard error about 0.8%, so a 5%
# bound is more than six standard errors; at most 16 KiB per group.
DISTINCT_LG_K = 14
# Quantiles of predicted points added reported per offense.
PPA_QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Largest absolute error of a heavy-hitter count, as a share of all rows.
HEAVY_COUNT_ERROR = 0.001
# Error of a frequent-items count, as a share of all rows, times the items tracked.
SKETCH_ERROR = 4.7


def approx_distinct_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct athletes and exact distinct plays per team and season."""
    s = read_table(spark, root, "player_play_stats", ["athlete_id", "play_id"])
    key = ["season", "team"]
    athletes = s.groupBy(*key).agg(F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", DISTINCT_LG_K)).alias("athletes"))
    # Apart from the sketches, which would else be kept for every play.
    plays = s.groupBy(*key).agg(F.countDistinct("play_id").alias("plays"))
    return athletes.join(plays, [athletes[k].eqNullSafe(plays[k]) for k in key]).select(
        *[athletes[k] for k in key], "athletes", "plays")


def approx_ppa_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of PPA per offense."""
    p = read_table(spark, root, "plays", ["ppa", "offense"]).where(
        F.col("ppa").isNotNull() & ~F.isnan("ppa"))
    q = F.percentile_approx("ppa", list(PPA_QUANTILES), QUANTILE_ACCURACY)
    out = p.groupBy(F.col("offense").alias("team")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("team", "n", *[F.col("q")[i].alias(f"p{int(round(x * 100))}")
                                     for i, x in enumerate(PPA_QUANTILES)])


def approx_heavy_offenses(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Offenses carrying at least ``share`` of all plays, from one bounded pass.

    A frequent-items sketch tracks a bounded number of offenses; its counts are
    off by a small share of the total at most, so every offense at or above
    ``share`` is kept and none below ``0.9 * share`` is reported.
    """
    eps = min(share / 10.0, HEAVY_COUNT_ERROR)
    tracked = math.ceil(SKETCH_ERROR / eps)
    plays = read_table(spark, root, "plays", ["offense"])
    top = plays.agg(F.count(F.lit(1)).alias("total"),
                    F.expr(f"approx_top_k(offense, {math.ceil(2 / share)}, {tracked})").alias("top"))
    return top.select("total", F.inline("top")).where(
        F.col("item").isNotNull() & (F.col("count") >= F.lit(share - eps) * F.col("total"))).select(
        F.col("item").alias("team"), F.col("count").cast("bigint").alias("est_plays"))
