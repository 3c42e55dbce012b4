"""Betting lines: typed provider rows, results against the spread and total,
consensus agreement and line moves.

Numbers arrive as text; they are parsed with built-in expressions (trimmed,
read as decimals; null, empty, 'PK' or other text gives null), never with
Python code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.text import parse_decimal, parse_failed
from gridiron.operators.games import current_played_games
from gridiron.operators.landing import store_path
from gridiron.sources.tables import read_table

CONSENSUS_PROVIDER = "consensus"
PARSED_FIELDS = ("spread", "spread_open", "over_under", "over_under_open")


def provider_lines(lines: DataFrame) -> DataFrame:
    """One typed row per game landing and provider record (narrow explode)."""
    rec = lines.select("game_id", "season", "week", "season_type", "home_team", "away_team",
                       F.explode("lines").alias("r"))
    failed = F.lit(False)
    for f in PARSED_FIELDS:
        failed = failed | parse_failed(F.col(f"r.{f}"))
    return rec.select(
        "game_id", "season", "week", "season_type", "home_team", "away_team",
        F.col("r.provider").alias("provider"),
        *[parse_decimal(F.col(f"r.{f}")).alias(f) for f in PARSED_FIELDS],
        F.col("r.home_moneyline").alias("home_moneyline"),
        F.col("r.away_moneyline").alias("away_moneyline"),
        (~failed).alias("parsed_ok"))


def flatten_betting_lines(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Provider lines flattened to typed rows; records whose numbers do not
    parse are also written apart, to the ``rejects`` table."""
    flat = provider_lines(read_table(spark, root, "betting_lines", ["lines"]))
    path = rejects or store_path(spark, root, "betting_line_rejects")
    flat.where(~F.col("parsed_ok")).write.mode("overwrite").parquet(path)
    return flat


def game_line(flat: DataFrame, field: str) -> DataFrame:
    """Per game: mean of the consensus records' parsed ``field`` over all
    landings, else the mean over every provider; games with none are absent."""
    v = F.col(field)
    per_game = flat.groupBy("game_id").agg(
        F.avg(F.when(F.col("provider") == CONSENSUS_PROVIDER, v)).alias("_consensus"),
        F.avg(v).alias("_any"))
    return per_game.select("game_id", F.coalesce("_consensus", "_any").alias(field)).where(
        F.col(field).isNotNull())


def _played(spark: SparkSession, root: str) -> DataFrame:
    return current_played_games(read_table(spark, root, "games", ["game_id", "landed_at"]))


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return provider_lines(read_table(spark, root, "betting_lines", ["lines"]))


def against_the_spread(spark: SparkSession, root: str) -> DataFrame:
    """Each played game against its line: home margin, spread and who covered."""
    games = _played(spark, root)
    line = game_line(_flat(spark, root), "spread")
    j = games.join(line, "game_id")
    margin = (F.col("home_points") - F.col("away_points")).cast("bigint")
    ats = margin + F.col("spread")
    return j.select(
        "game_id", "season", "week", "home_team", "away_team", margin.alias("home_margin"),
        "spread", ats.alias("ats_margin"),
        F.when(ats > 0, "home").when(ats < 0, "away").otherwise("push").alias("result"))


def team_ats_records(spark: SparkSession, root: str) -> DataFrame:
    """Record against the spread per team and season."""
    ats = against_the_spread(spark, root)
    sides = ats.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), (F.col("result") == "home").alias("cover"),
                 (F.col("result") == "away").alias("miss")),
        F.struct(F.col("away_team").alias("team"), (F.col("result") == "away").alias("cover"),
                 (F.col("result") == "home").alias("miss")))), "result")
    out = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("cover"), 1)).alias("covers"),
        F.count(F.when(F.col("miss"), 1)).alias("non_covers"),
        F.count(F.when(F.col("result") == "push", 1)).alias("pushes"))
    decided = F.col("covers") + F.col("non_covers")
    return out.withColumn("cover_rate", F.when(decided > 0, F.col("covers") / decided))


# Spread bands for favourites, by size of the spread in points: each band
# holds spreads above the previous limit up to and including its own; the
# last band is open-ended.
SPREAD_BANDS = (("0-3", 3.0), ("3-7", 7.0), ("7-14", 14.0), ("14+", None))


def favorite_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per season and spread band: played games with a favourite (spread not
    zero), how often the favourite won outright and covered, and the mean
    size of the spread.  Cover rate leaves pushes out of its denominator."""
    ats = against_the_spread(spark, root).where(F.col("spread") != 0)
    size = F.abs(F.col("spread"))
    band = F.lit(SPREAD_BANDS[-1][0])
    for name, limit in reversed(SPREAD_BANDS[:-1]):
        band = F.when(size <= limit, F.lit(name)).otherwise(band)
    home_fav = F.col("spread") < 0
    won = F.when(home_fav, F.col("home_margin") > 0).otherwise(F.col("home_margin") < 0)
    covered = F.col("result") == F.when(home_fav, F.lit("home")).otherwise(F.lit("away"))
    t = ats.groupBy("season", band.alias("spread_band")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(won, 1)).alias("favorite_wins"),
        F.count(F.when(covered, 1)).alias("favorite_covers"),
        F.count(F.when(F.col("result") != "push", 1)).alias("_decided"),
        F.avg(size).alias("mean_spread"))
    return t.select(
        "season", "spread_band", "games", "favorite_wins",
        (F.col("favorite_wins") / F.col("games")).alias("favorite_win_rate"),
        "favorite_covers",
        F.when(F.col("_decided") > 0,
               F.col("favorite_covers") / F.col("_decided")).alias("cover_rate"),
        "mean_spread")


def over_under_results(spark: SparkSession, root: str) -> DataFrame:
    """Whether each played game went over or under its betting total."""
    games = _played(spark, root)
    total = game_line(_flat(spark, root), "over_under")
    j = games.join(total, "game_id")
    pts = (F.col("home_points") + F.col("away_points")).cast("bigint")
    return j.select("game_id", "season", pts.alias("total_points"), "over_under",
                    F.when(pts > F.col("over_under"), "over")
                     .when(pts < F.col("over_under"), "under").otherwise("push").alias("result"))


def consensus_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Spread agreement across providers for each game."""
    flat = _flat(spark, root).where(F.col("spread").isNotNull())
    return flat.groupBy("game_id").agg(
        F.countDistinct("provider").alias("providers"),
        F.count(F.lit(1)).alias("records"),
        F.avg("spread").alias("mean_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        (F.max("spread") - F.min("spread")).alias("spread_range"))


def largest_line_moves(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` games whose spread moved most between open and close.

    The per-game maximum is an aggregate; the final top-k is an ordered
    limit, which Spark runs as a per-partition top-k merged once.
    """
    flat = _flat(spark, root)
    moves = flat.where(F.col("spread").isNotNull() & F.col("spread_open").isNotNull()).select(
        "game_id", "season", "provider", F.abs(F.col("spread") - F.col("spread_open")).alias("move"))
    w = Window.partitionBy("game_id").orderBy(F.col("move").desc(), F.col("provider").asc_nulls_last())
    per_game = moves.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return per_game.orderBy(F.col("move").desc(), F.col("game_id").asc()).limit(k).select(
        "game_id", "season", "move", "provider")
