"""Structured Streaming jobs over landings.

Every job takes a streaming DataFrame (for example
``spark.readStream.schema(...).parquet(folder)``), a checkpoint location for
its progress and state, and a stored table to keep its result in.  Sinks are
``foreachBatch`` upserts keyed by the result's key: replaying a micro-batch
after a failure rewrites the same rows, so restarts neither lose nor double
count anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridiron.operators.landing import latest_landing, touched_partitions, upsert, write_partitions
from gridiron.operators.plays import label_flags
from gridiron.sources.tables import PLAYS_DDL, schema_of

PLAYS_PARTITIONS = ("season", "season_type", "week")
# Event-time lateness tolerated before a landing is dropped from windowed counts.
DEFAULT_WATERMARK = "2 hours"
# Width of an event-time window of play counts.
DEFAULT_WINDOW = "15 minutes"


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) unless the session chose a provider: per-play state grows
    with the number of plays and must not live on executor heaps.  A query
    restarted from an existing checkpoint keeps the provider it started with."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, DISK_STATE_PROVIDER)


def start_upserts(df: DataFrame, checkpoint: str, batch_fn, available_now: bool,
           output_mode: str = "append", stateful: bool = False) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch of ``df``."""
    if stateful:
        use_disk_state(df.sparkSession)
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_fn))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_plays_stream(plays: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``store`` as the current plays table while landings stream in.

    Each micro-batch is upserted by play_id (latest ``landed_at`` wins, an
    older landing never replaces a newer one) into partitions by season,
    season type and week; only partitions touched by the batch are rewritten.
    """
    schema = schema_of(PLAYS_DDL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, batch, store, "play_id", PLAYS_PARTITIONS, schema)

    return start_upserts(plays, checkpoint, merge, available_now)


LIVE_WP_KEY = ("game_id", "adjust_for_spread")
LIVE_WP_FIELDS = ("play_id", "home", "away", "home_score", "away_score", "time_remaining",
                  "home_win_prob")
LIVE_WP_DDL = (
    "game_id bigint, adjust_for_spread boolean, play_id bigint, play_number bigint, home string, "
    "away string, home_score bigint, away_score bigint, time_remaining bigint, "
    "home_win_prob double, plays_seen bigint, batch_id bigint")


def live_win_probability_stream(wp: DataFrame, store: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Running latest win probability per game and variant.

    A streaming aggregate keeps, per (game, variant), the row with the
    greatest play number (``max`` over a struct led by play_number) and the
    number of rows seen; its state lives in the checkpoint.  Each batch writes
    only its updated groups, as a partition of its own: a failed write leaves
    the earlier ones as they are, and a repeated batch replaces itself.
    """
    latest = F.max(F.struct("play_number", *LIVE_WP_FIELDS)).alias("latest")
    agg = wp.groupBy(*LIVE_WP_KEY).agg(latest, F.count(F.lit(1)).alias("plays_seen"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LIVE_WP_KEY, "latest.play_id", "latest.play_number",
                            *[f"latest.{c}" for c in LIVE_WP_FIELDS if c != "play_id"],
                            "plays_seen", F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_partitions(rows, store, ["batch_id"])

    return start_upserts(agg, checkpoint, merge, available_now, output_mode="update", stateful=True)


def read_live_win_probability(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of each game and variant."""
    versions = spark.read.schema(schema_of(LIVE_WP_DDL)).parquet(store)
    return latest_landing(versions, LIVE_WP_KEY, "batch_id").select(
        "game_id", "adjust_for_spread", "play_id", "play_number", "home", "away", "home_score",
        "away_score", "time_remaining", "home_win_prob", "plays_seen")


def offense_success_stream(plays: DataFrame, store: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Offensive success counts per team kept current while plays stream in.

    Each batch is upserted into the current plays under ``store``; then the
    weeks it touched are counted anew from those plays, and their counts are
    replaced.  A batch that is repeated after a failure gives the same plays
    and the same counts.
    """
    schema = schema_of(PLAYS_DDL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = upsert(batch.sparkSession, batch, f"{store}/plays", "play_id", PLAYS_PARTITIONS, schema)
        touched = label_flags(touched_partitions(current, batch, PLAYS_PARTITIONS))
        counts = touched.groupBy(*PLAYS_PARTITIONS, F.col("offense").alias("team")).agg(
            F.count(F.when(F.col("counted"), 1)).alias("plays"),
            F.coalesce(F.sum(F.when(F.col("counted"), F.col("success"))), F.lit(0)).cast("bigint").alias("successes"))
        write_partitions(counts, f"{store}/counts", PLAYS_PARTITIONS)

    return start_upserts(plays, checkpoint, merge, available_now)


def read_offense_success(spark: SparkSession, store: str) -> DataFrame:
    t = spark.read.parquet(f"{store}/counts").groupBy("team").agg(
        F.sum("plays").alias("plays"), F.sum("successes").alias("successes"))
    return t.where(F.col("plays") > 0).withColumn("success_rate", F.col("successes") / F.col("plays"))


def watermarked_play_counts(plays: DataFrame, watermark: str = DEFAULT_WATERMARK,
                            window: str = DEFAULT_WINDOW) -> DataFrame:
    """Plays per game, quarter and event-time window (wall-clock time).

    Rows without a wall-clock time cannot be placed in event time and are
    left out; a landing whose time is older than the watermark (the latest
    event time seen minus ``watermark``) is dropped.  A play that lands again
    within the watermark, as a repeat or corrected, counts once.  Windows are emitted
    once the watermark passes their end.
    """
    timed = plays.where(F.col("wallclock").isNotNull()).withWatermark("wallclock", watermark)
    timed = timed.dropDuplicatesWithinWatermark(["play_id"])
    counts = timed.groupBy("game_id", "period", F.window("wallclock", window).alias("w")).agg(
        F.count(F.lit(1)).alias("plays"))
    return counts.select("game_id", "period", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "plays")


def late_play_counts_stream(plays: DataFrame, store: str, checkpoint: str,
                            watermark: str = DEFAULT_WATERMARK, window: str = DEFAULT_WINDOW,
                            available_now: bool = True) -> StreamingQuery:
    """Append finished event-time windows of play counts to ``store``."""
    counts = watermarked_play_counts(plays, watermark, window)
    w = (counts.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", store))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
