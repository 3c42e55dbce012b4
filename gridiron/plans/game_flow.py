"""How games unfold: breaks in play, and how long leads last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.landing import latest_landing
from gridiron.operators.series import next_in_order, running_total
from gridiron.sources.tables import read_table

STOPPAGE_SECONDS = 90
_BLOCK = 3_600_000_000  # microseconds of a game that are ordered in one task
QUARTER_SECONDS = 900


def play_stoppages(spark: SparkSession, root: str, seconds: float = STOPPAGE_SECONDS) -> DataFrame:
    """Breaks between plays that are longer than ``seconds``, such as reviews and
    weather delays, with the game's plays up to then.

    Plays of the same moment are one row with a count, and re-sent plays count
    once, so neither splits a break.
    """
    plays = latest_landing(read_table(spark, root, "plays").select("play_id", "game_id", "wallclock", "landed_at"), "play_id")
    moments = (plays.where(F.col("wallclock").isNotNull())
               .groupBy("game_id", F.unix_micros("wallclock").alias("at")).agg(F.count("*").alias("n")))
    counted = running_total(moments, ["game_id"], "at", "n", "plays_before", F.floor(F.col("at") / _BLOCK))
    ordered = next_in_order(counted, ["game_id"], "at", ["at"], block=_BLOCK)
    return ordered.where(F.col("next_at") - F.col("at") > seconds * 1_000_000).select(
        "game_id", F.timestamp_micros("at").alias("stopped_at"), F.timestamp_micros("next_at").alias("resumed_at"),
        ((F.col("next_at") - F.col("at")) / 1_000_000).alias("length_seconds"),
        F.col("plays_before").cast("bigint").alias("plays_before"))


def leads(spark: SparkSession, root: str) -> DataFrame:
    """``game_id, size, lasted_seconds, lost``: every lead taken in regular time.

    A lead begins where a team is ahead that wasn't at the play before, and is
    lost where it no longer is; otherwise it is held to the game's last play.
    """
    plays = latest_landing(read_table(spark, root, "plays").select(
        "play_id", "game_id", "landed_at", "drive_number", "play_number", "period", "clock", "offense", "defense",
        "offense_score", "defense_score"), "play_id")
    ahead = F.col("offense_score") - F.col("defense_score")
    second = QUARTER_SECONDS * F.col("period") - 60 * F.col("clock.minutes") - F.col("clock.seconds")
    timed = plays.where(F.col("period").between(1, 4) & ahead.isNotNull() & second.isNotNull()).select(
        "game_id", second.alias("at"), "drive_number", "play_number", "play_id", F.abs(ahead).alias("size"),
        F.coalesce(F.when(ahead > 0, F.col("offense")).when(ahead < 0, F.col("defense")), F.lit("")).alias("leader"))
    order = ["at", "drive_number", "play_number", "play_id"]
    last = timed.groupBy("game_id").agg(F.max("at").alias("last_at"), F.min(F.struct(*order, "size", "leader")).alias("first"))
    following = next_in_order(timed, ["game_id"], order, [*order, "size", "leader"], block=QUARTER_SECONDS)
    turns = following.where(F.col("next_leader") != F.col("leader")).select(
        "game_id", *[F.col(f"next_{c}").alias(c) for c in (*order, "size", "leader")])
    turns = turns.unionByName(last.select("game_id", "first.*"))
    turn = Window.partitionBy("game_id").orderBy(*order)
    return (turns.withColumn("lost_at", F.lead("at").over(turn)).where(F.col("leader") != "").join(last, "game_id")
            .select("game_id", "size", (F.coalesce("lost_at", "last_at") - F.col("at")).alias("lasted_seconds"),
                    F.col("lost_at").isNotNull().alias("lost")))


def lead_survival(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a lead of a given size lasts a given time: the product-limit
    estimate, in which leads held to the end count for as long as they lasted.

    Leads are summed by size and time first, so the windows see a bounded table.
    """
    lasted = leads(spark, root).groupBy("size", "lasted_seconds").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("lost"), 1)).alias("lost"))
    by_size = Window.partitionBy("size")
    at_risk = lasted.withColumn("at_risk", F.sum("n").over(by_size.orderBy(F.desc("lasted_seconds"))))
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_size.orderBy("lasted_seconds"))
    return at_risk.where("lost > 0").select("size", "lasted_seconds", "at_risk", "lost", survival.alias("survival"))
