"""Box-score havoc against the success a defense allows in the plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators import plays as P
from gridiron.operators.nested import explode_section
from gridiron.plans.datasets import box_scores
from gridiron.sources.tables import read_table

# Fewest defense-games from which a season's correlation is reported; it is null before.
MIN_GAMES = 3


def defense_game_havoc(spark: SparkSession, root: str) -> DataFrame:
    """Per game and defense: box-score havoc rate beside the success rate it
    allowed on the game's labelled plays (joined by game and team name)."""
    havoc = explode_section(box_scores(spark, root), "teams.havoc").select(
        "game_id", F.col("team").alias("defense"), F.col("total").alias("havoc"))
    allowed = P.label_plays(read_table(spark, root, "plays")).groupBy(
        "season", "game_id", "defense").agg(
        F.count(F.lit(1)).alias("plays"), F.avg("success").alias("allowed_success"))
    return allowed.join(havoc, ["game_id", "defense"]).where(F.col("havoc").isNotNull())


def havoc_vs_success(spark: SparkSession, root: str) -> DataFrame:
    """Per season: how strongly a defense's havoc rate in a game goes with the
    success rate it allowed (Pearson correlation over defense-games)."""
    rows = defense_game_havoc(spark, root)
    agg = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("havoc").alias("mean_havoc"),
        F.avg("allowed_success").alias("mean_allowed_success"),
        F.corr("havoc", "allowed_success").alias("r"),
        F.var_pop("havoc").alias("vx"), F.var_pop("allowed_success").alias("vy"))
    return agg.select(
        "season", "games", "mean_havoc", "mean_allowed_success",
        F.when((F.col("games") >= MIN_GAMES) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r")).alias("pearson"))
