"""Win probability: added probability per play, swing plays, volatility and
calibration against results.

The next play of a series is found with :func:`next_in_order`, which splits
every (game, variant) series into blocks of consecutive play numbers, so
even a game holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.games import current_played_games
from gridiron.operators.series import next_in_order
from gridiron.sources.tables import read_table

GAME_SERIES = ("game_id", "adjust_for_spread")

# Calibration bands of win probability: tenths, with 1.0 in the top band.
CALIBRATION_BANDS = 10


def _wp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "win_probability", ["game_id", "play_number", "home_win_prob"])


def with_next_prob(wp: DataFrame, series=GAME_SERIES) -> DataFrame:
    """Adds next_prob: home_win_prob of the next greater play_number in the series."""
    out = next_in_order(wp, list(series), "play_number", ["home_win_prob"])
    return out.withColumnRenamed("next_home_win_prob", "next_prob")


def win_probability_added(spark: SparkSession, root: str) -> DataFrame:
    """Win probability added by each play, for the home team and the side with the ball."""
    wp = with_next_prob(_wp(spark, root))
    home_wpa = F.col("next_prob") - F.col("home_win_prob")
    return wp.select(
        "game_id", "adjust_for_spread", "play_id", "play_number", "home_ball", "home_win_prob",
        home_wpa.alias("home_wpa"),
        F.when(F.col("home_ball"), home_wpa).otherwise(-home_wpa).alias("offense_wpa"))


def top_swing_plays(spark: SparkSession, root: str, k: int = 3,
                    adjust_for_spread: bool = False) -> DataFrame:
    """The ``k`` plays of each game that moved win probability the most."""
    wp = _wp(spark, root).where(F.col("adjust_for_spread") == F.lit(bool(adjust_for_spread)))
    swings = with_next_prob(wp).withColumn(
        "swing", F.abs(F.col("next_prob") - F.col("home_win_prob"))).where(F.col("swing").isNotNull())
    w = Window.partitionBy("game_id").orderBy(F.col("swing").desc(), F.col("play_number").asc())
    ranked = swings.withColumn("swing_rank", F.row_number().over(w)).where(F.col("swing_rank") <= k)
    return ranked.select("game_id", F.col("swing_rank").cast("int"), "play_id", "play_number", "swing")


def win_probability_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Total movement, extremes and 50% crossings of win probability per game."""
    wp = _wp(spark, root).where(F.col("home_win_prob").isNotNull())
    steps = with_next_prob(wp.select(*GAME_SERIES, "play_number", "home_win_prob"))
    p, q = F.col("home_win_prob"), F.col("next_prob")
    crossed = ((p > 0.5) & (q < 0.5)) | ((p < 0.5) & (q > 0.5))
    return steps.groupBy(*GAME_SERIES).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(F.abs(p - q)), F.lit(0.0)).alias("total_movement"),
        F.min(p).alias("min_prob"), F.max(p).alias("max_prob"),
        F.count(F.when(crossed, 1)).alias("crossings"))


def win_probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Actual home win share per band of the service's win probability."""
    games = current_played_games(read_table(spark, root, "games", ["game_id", "landed_at"]))
    decided = games.where(F.col("home_points") != F.col("away_points")).select(
        "game_id", (F.col("home_points") > F.col("away_points")).cast("int").alias("home_won"))
    wp = _wp(spark, root).where(F.col("home_win_prob").isNotNull())
    n = CALIBRATION_BANDS
    band = F.least(F.floor(F.col("home_win_prob") * n) / n, F.lit((n - 1) / n))
    rows = wp.join(decided, "game_id").select("adjust_for_spread", band.alias("band"),
                                               "home_win_prob", "home_won")
    return rows.groupBy("adjust_for_spread", "band").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg("home_win_prob").alias("mean_prob"),
        F.avg("home_won").alias("home_win_share"))


def comeback_wins(spark: SparkSession, root: str) -> DataFrame:
    """Per decided played game and win-probability variant: winner, loser,
    final margin and the winner's lowest win probability during the game -
    how far back the winner came.

    Win probability rows are reduced to one row per game and variant before
    they meet the games, so the join moves two rows per game.
    """
    games = current_played_games(read_table(spark, root, "games", ["game_id", "landed_at"])).where(
        F.col("home_points") != F.col("away_points"))
    wp = _wp(spark, root).where(F.col("home_win_prob").isNotNull())
    per_game = wp.groupBy(*GAME_SERIES).agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("home_win_prob").alias("_low"), F.max("home_win_prob").alias("_high"))
    home_won = F.col("home_points") > F.col("away_points")
    j = per_game.join(games.select("game_id", "season", "week", "home_team", "away_team",
                                   "home_points", "away_points"), "game_id")
    return j.select(
        "game_id", "adjust_for_spread", "season", "week",
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.abs(F.col("home_points") - F.col("away_points")).alias("margin"), "plays",
        F.when(home_won, F.col("_low")).otherwise(1 - F.col("_high")).alias("winner_lowest_win_prob"))
