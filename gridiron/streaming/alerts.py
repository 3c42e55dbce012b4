"""Alerts whenever the lead in a game changes hands, kept current while plays stream in.

The stream's state holds the landings of a game, so a play that lands late or
corrected may add, change or withdraw alerts.  State lives in the checkpoint; the
stored table has one row per game, which each batch replaces, so a batch that is
repeated after a restart neither loses nor doubles an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridiron.operators.landing import upsert
from gridiron.sources.tables import schema_of
from gridiron.streaming.jobs import PLAYS_PARTITIONS, start_upserts

_ALERTS = "array<struct<play_id:bigint,period:bigint,leader:string,previous_leader:string,margin:bigint>>"
_GAME = f"game_id bigint, season bigint, season_type string, week bigint, alerts {_ALERTS}"


def lead_changes(games: DataFrame) -> DataFrame:
    """Turn each game's ``landings`` into ``alerts``: plays whose leader differs from
    that of the nearest earlier play with one.

    Landings are structs that begin with ``play_id, landed_at``.
    """
    def newest(landing, i):
        following = F.get("landings", i + 1)
        return following.isNull() | ~following["play_id"].eqNullSafe(landing["play_id"])

    def in_game_order(play):
        return F.struct(*[play[c].alias(c) for c in ("drive_number", "play_number", "play_id", "period", "leader", "margin")])

    def with_previous(play, i):
        return F.struct(play["play_id"].alias("play_id"), play["period"].alias("period"), play["leader"].alias("leader"),
                        F.get("led", i - 1)["leader"].alias("previous_leader"), play["margin"].alias("margin"))

    plays = games.withColumn("landings", F.sort_array("landings")).withColumn("plays", F.filter("landings", newest))
    led = plays.withColumn("led", F.sort_array(F.transform(
        F.filter("plays", lambda play: play["leader"].isNotNull()), in_game_order)))
    alerts = F.filter(F.transform("led", with_previous), lambda play: play["leader"] != play["previous_leader"])
    return led.withColumn("alerts", alerts).select(*schema_of(_GAME).fieldNames())


def lead_change_stream(plays: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts of every game in ``store`` while landings stream in."""
    ahead = F.col("offense_score") - F.col("defense_score")
    leader = F.when(ahead > 0, F.col("offense")).when(ahead < 0, F.col("defense"))
    landing = F.struct("play_id", "landed_at", "drive_number", "play_number", "period", leader.alias("leader"),
                       F.abs(ahead).alias("margin"))
    games = lead_changes(plays.groupBy("game_id").agg(
        *[F.max(c).alias(c) for c in PLAYS_PARTITIONS], F.collect_set(landing).alias("landings")))
    schema = schema_of(f"{_GAME}, batch_id bigint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Kept, as an upsert reads its batch more than once, and each reading would update the state anew.
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        upsert(batch.sparkSession, rows, store, "game_id", PLAYS_PARTITIONS, schema, order="batch_id")
        rows.unpersist()

    return start_upserts(games, checkpoint, merge, available_now, output_mode="update", stateful=True)


def read_lead_changes(spark: SparkSession, store: str) -> DataFrame:
    """One row per alert that holds now."""
    games = spark.read.schema(schema_of(f"{_GAME}, batch_id bigint")).parquet(store)
    return games.select("game_id", "season", F.inline("alerts")).select(
        "play_id", "game_id", "season", "period", "leader", "previous_leader", "margin")
