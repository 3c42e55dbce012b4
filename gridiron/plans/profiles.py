"""Team efficiency jobs over the plays table.

Every job reads ``<root>/plays.parquet``, labels competitive scrimmage plays
once (one narrow stage) and aggregates with partial aggregation before the
first shuffle.  Ranks are computed over aggregated rows only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.ranks import EXACT_SUM_TYPE, exact_mean, percentile_rank
from gridiron.operators import plays as P
from gridiron.operators import profiles as PR
from gridiron.operators.landing import latest_landing
from gridiron.sources.tables import read_table


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plays", ["play_type", "offense", "defense", "period"])


def scrimmage_play_labels(spark: SparkSession, root: str) -> DataFrame:
    """Competitive scrimmage plays with success, pass, run and situation labels."""
    return P.label_plays(_plays(spark, root))


def team_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Offense and defense efficiency profile of every team over all plays."""
    return PR.team_profiles(P.label_plays(_plays(spark, root)))


def team_profiles_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Team profiles for every season at once, each season ranked on its own."""
    return PR.team_profiles(P.label_plays(_plays(spark, root)), by=["season"])


def offense_success_rank(spark: SparkSession, root: str) -> DataFrame:
    """Offensive success rate per team with its percentile rank among offenses."""
    labelled = P.label_plays(_plays(spark, root))
    per_team = labelled.groupBy(F.col("offense").alias("team")).agg(
        F.avg("success").alias("offense_success"))
    return per_team.select("team", "offense_success",
                           percentile_rank("offense_success").alias("o_success_rank"))


def _split_job(spark: SparkSession, root: str, value: str) -> DataFrame:
    labelled = P.label_plays(_plays(spark, root))
    agg = PR.split_metric(labelled, value)
    return agg.withColumn("rank", percentile_rank("m", ["side", "split"]))


def success_rate_by_side_split(spark: SparkSession, root: str) -> DataFrame:
    """Success rate per team for offense and defense over all, pass and run plays."""
    df = _split_job(spark, root, "success")
    return df.select("side", "split", "team", F.col("n").alias("plays"),
                     F.col("m").alias("success_rate"), F.col("rank").alias("success_rank"))


def isoppp_by_side_split(spark: SparkSession, root: str) -> DataFrame:
    """Mean PPA on successful plays per team, side and split, ranked."""
    df = _split_job(spark, root, "isoppp")
    return df.select("side", "split", "team", F.col("n").alias("successful_plays"),
                     F.col("m").alias("isoppp"), F.col("rank").alias("isoppp_rank"))


def situational_run_rates(spark: SparkSession, root: str) -> DataFrame:
    """Run rate per offense on standard downs and on passing downs."""
    labelled = P.label_plays(_plays(spark, root))
    run = F.col("run_play").cast("int")
    out = labelled.groupBy(F.col("offense").alias("team")).agg(
        F.count(F.when(F.col("situation") == "standard", 1)).alias("std_downs_plays"),
        F.avg(F.when(F.col("situation") == "standard", run)).alias("std_downs_run_rate"),
        F.count(F.when(F.col("situation") == "passing", 1)).alias("pass_downs_plays"),
        F.avg(F.when(F.col("situation") == "passing", run)).alias("pass_downs_run_rate"),
    )
    return out


def competitive_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every play outside garbage time, unchanged (a reusable play set)."""
    return P.competitive_plays(_plays(spark, root))


def normalized_field_position(spark: SparkSession, root: str) -> DataFrame:
    """Field position and distance rewritten to the offense's view."""
    plays = _plays(spark, root).where(F.col("yard_line").isNotNull() & F.col("distance").isNotNull())
    keep = plays.select("play_id", "offense", "away", "yard_line", "distance",
                        F.col("yard_line").alias("yard_line_in"),
                        F.col("distance").alias("distance_in"))
    return P.normalize_field_position(keep).select(
        "play_id", "offense", "away", "yard_line_in", "distance_in", "yard_line", "distance")


def conference_success_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Offensive success rate and explosiveness per team and season, ranked
    within the team's conference."""
    labelled = P.label_plays(_plays(spark, root), keep=["offense_conference"])
    per_team = labelled.groupBy("season", F.col("offense_conference").alias("conference"),
                                F.col("offense").alias("team")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg("success").alias("success_rate"),
        exact_mean(F.when(F.col("success") == 1, F.col("ppa"))).alias("isoppp"),
    )
    grp = ["season", "conference"]
    return per_team.select(
        "season", "conference", "team", "plays",
        "success_rate", percentile_rank("success_rate", grp).alias("success_rank"),
        "isoppp", percentile_rank("isoppp", grp).alias("isoppp_rank"))


def weekly_cumulative_success(spark: SparkSession, root: str) -> DataFrame:
    """Season-to-date offensive success rate and rank for every team after each week.

    One scan of the plays gives a row per (season, week, offense).  A team's row
    holds until its next one: it is repeated for the weeks of the season between
    the two, so a team keeps a row in weeks it did not play.
    """
    labelled = P.label_plays(_plays(spark, root).where(F.col("season_type") == "regular"))
    weekly = labelled.groupBy("season", "week", F.col("offense").alias("team")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("success").alias("s"))
    own = Window.partitionBy("season", "team").orderBy("week")
    run = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = weekly.select(
        "season", "week", "team",
        F.collect_set("week").over(Window.partitionBy("season")).alias("weeks"),
        F.lead("week").over(own).alias("next_week"),
        F.sum("n").over(run).cast("bigint").alias("plays_to_date"),
        (F.sum("s").over(run) / F.sum("n").over(run)).alias("success_to_date"))
    held = F.filter("weeks", lambda w: (w >= F.col("week"))
                    & (F.col("next_week").isNull() | (w < F.col("next_week"))))
    cum = to_date.select("season", F.explode(held).alias("week"), "team", "plays_to_date", "success_to_date")
    return cum.select("season", "week", "team", "plays_to_date", "success_to_date",
                      percentile_rank("success_to_date", ["season", "week"]).alias("rank_to_date"))


def team_game_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per game and offense: plays, success rate, explosiveness and pass share."""
    labelled = P.label_plays(_plays(spark, root))
    return labelled.groupBy("game_id", F.col("offense").alias("team")).agg(
        F.min("defense").alias("defense"),
        F.count(F.lit(1)).alias("plays"),
        F.avg("success").alias("success_rate"),
        exact_mean(F.when(F.col("success") == 1, F.col("ppa"))).alias("isoppp"),
        F.avg(F.col("pass_play").cast("int")).alias("pass_share"),
        F.avg(F.col("run_play").cast("int")).alias("run_share"),
    )


# Bands of yards to gain for the down-and-distance table: each holds the
# distances up to and including its limit; the last is open-ended.
DISTANCE_BANDS = (("1-2", 2), ("3-6", 6), ("7-10", 10), ("11+", None))


def distance_band() -> Column:
    """The band of yards to gain that a labelled play is in."""
    band = F.lit(DISTANCE_BANDS[-1][0])
    for name, limit in reversed(DISTANCE_BANDS[:-1]):
        band = F.when(F.col("distance") <= limit, F.lit(name)).otherwise(band)
    return band


def situational_cube(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and explosiveness by season, down, distance band and quarter,
    with every subtotal; a null column stands for all its values.

    Plays are summed by all four columns first.  Only that small table is expanded
    to the 16 groupings, and its exact sums add up to those of the plays.
    """
    by = ["season", "down", "distance_band", "period"]
    labelled = P.label_plays(_plays(spark, root), keep=["period"]).withColumn("distance_band", distance_band())
    success = F.col("success") == 1
    cells = labelled.groupBy(*by).agg(
        F.count("*").alias("n"), F.count(F.when(success, 1)).alias("successes"),
        F.sum(F.when(success, F.col("ppa").cast(EXACT_SUM_TYPE))).alias("ppa"))
    isoppp = (F.sum("ppa").cast(EXACT_SUM_TYPE) / F.sum("successes")).cast("double")
    return cells.cube(*by).agg(
        F.sum("n").alias("plays"), (F.sum("successes") / F.sum("n")).alias("success_rate"),
        F.when(F.sum("successes") > 0, isoppp).alias("isoppp")).where("plays > 0")


INTERVAL = (0.025, 0.975)


def resampled_rates(n: np.ndarray, successes: np.ndarray) -> np.ndarray:
    """The ``INTERVAL`` points of the success rate of ``n`` plays drawn from these
    with replacement.

    The successes drawn follow a binomial distribution, so its exact points are
    taken instead of those of a number of random samples.  Only numbers within ten
    standard deviations are looked at.
    """
    points = np.empty((2, len(n)))
    for i, (total, k) in enumerate(zip(n.tolist(), successes.tolist())):
        rate = k / total
        reach = 10 * math.sqrt(total * rate * (1 - rate)) + 10
        drawn = np.arange(max(0, math.floor(k - reach)), min(total, math.ceil(k + reach)) + 1)
        if k in (0, total):
            points[:, i] = rate
            continue
        steps = np.log((total - drawn[:-1]) / drawn[1:] * (rate / (1 - rate)))
        weight = np.concatenate(([0.0], np.cumsum(steps)))
        share = np.exp(weight - weight.max())
        points[:, i] = drawn[np.searchsorted(np.cumsum(share / share.sum()), INTERVAL)] / total
    return points


def success_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How sure each offense's success rate of a season is: a 95 % interval over
    resamples of its labelled plays."""
    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            low, high = resampled_rates(rows["plays"].to_numpy(), rows["successes"].to_numpy())
            rate = rows["successes"] / rows["plays"]
            yield pd.DataFrame({"season": rows["season"], "team": rows["offense"], "plays": rows["plays"],
                                "success_rate": rate, "low": np.minimum(low, rate), "high": np.maximum(high, rate)})

    labelled = P.label_plays(_plays(spark, root))
    return labelled.groupBy("season", "offense").agg(
        F.count("*").alias("plays"), F.sum("success").cast("bigint").alias("successes")).mapInPandas(
        bounds, "season bigint, team string, plays bigint, success_rate double, low double, high double")


def success_by_down_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per season, down and band of yards to gain: labelled plays, success
    rate, explosiveness (exact mean PPA of successful plays) and pass share.
    Distances are the repaired ones of the labels (0 becomes 1); the table
    holds a few dozen rows per season, aggregated map-side before its one
    shuffle."""
    labelled = P.label_plays(_plays(spark, root))
    return labelled.groupBy("season", "down", distance_band().alias("distance_band")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg("success").alias("success_rate"),
        exact_mean(F.when(F.col("success") == 1, F.col("ppa"))).alias("isoppp"),
        F.avg(F.col("pass_play").cast("int")).alias("pass_share"))


def current_plays(spark: SparkSession, root: str) -> DataFrame:
    """Latest landing of every play (re-sends replace earlier versions)."""
    return latest_landing(_plays(spark, root), "play_id")
