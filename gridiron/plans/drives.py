"""Situational offense from current plays: third downs, red-zone drives and
expected points.

All jobs first keep the latest landing of each play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.joins import broadcast_if_small
from gridiron.operators.landing import latest_landing
from gridiron.operators.plays import SCRIMMAGE_PLAY_TYPES
from gridiron.operators.series import next_in_order
from gridiron.sources.tables import read_table

# Play types that count as third-down attempts.
THIRD_DOWN_PLAY_TYPES = ("Rush", "Pass Reception", "Pass Incompletion", "Sack",
                         "Passing Touchdown", "Rushing Touchdown")
# Offensive touchdown play types.
OFFENSE_TOUCHDOWN_TYPES = ("Passing Touchdown", "Rushing Touchdown")
# Yards to the goal line at or inside which a drive has reached the red zone.
RED_ZONE_YARDS = 20
# Distances with a real expected-points row (yards to gain).
EXPECTED_POINTS_DISTANCES = (1, 99)
# Rows in the expected-points table (4 downs x 99 distances x 99 yard lines, with margin).
MAX_EXPECTED_POINTS_ROWS = 50_000
# Points credited to the offense at the end of a scoring play when measuring
# expected points added: touchdown (with the try), field goal, and what the
# defense scores against it.
SCORE_POINTS = {"Passing Touchdown": 7.0, "Rushing Touchdown": 7.0, "Field Goal Good": 3.0,
                "Interception Return Touchdown": -7.0, "Fumble Return Touchdown": -7.0, "Safety": -2.0}
# Snaps from scrimmage: the profile scrimmage types plus untyped passes and
# interceptions without a return.
SNAP_PLAY_TYPES = (*SCRIMMAGE_PLAY_TYPES, "Pass", "Pass Interception")
# Snaps whose yards are a return by the defense, not a gain.
RETURN_PLAY_TYPES = ("Pass Interception", "Pass Interception Return", "Interception Return Touchdown",
                     "Fumble Recovery (Opponent)", "Fumble Return Touchdown")
# Drive numbers per block when looking up a game's next play (a block holds
# the plays of this many consecutive drives).
DRIVES_PER_BLOCK = 8


def current_plays(spark: SparkSession, root: str) -> DataFrame:
    return latest_landing(read_table(spark, root, "plays", ["play_id", "landed_at"]), "play_id")


def third_down_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Third-down conversion rate per offense and season."""
    p = current_plays(spark, root).where(
        (F.col("down") == 3) & F.col("distance").isNotNull() & F.col("yards_gained").isNotNull()
        & F.col("play_type").isin(*THIRD_DOWN_PLAY_TYPES))
    converted = (F.col("yards_gained") >= F.col("distance")) | F.col("play_type").endswith("Touchdown")
    return p.groupBy("season", F.col("offense").alias("team")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(converted, 1)).alias("conversions")).withColumn(
        "conversion_rate", F.col("conversions") / F.col("attempts"))


def red_zone_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Touchdown rate of drives that reach the opponent's 20, per offense and season."""
    p = current_plays(spark, root)
    drives = p.groupBy("drive_id").agg(
        F.min(F.struct("play_number", "offense")).getField("offense").alias("team"),
        F.min(F.struct("play_number", "season")).getField("season").alias("season"),
        F.max((F.col("yards_to_goal") <= RED_ZONE_YARDS).cast("int")).alias("red_zone"),
        F.max(F.col("play_type").isin(*OFFENSE_TOUCHDOWN_TYPES).cast("int")).alias("touchdown"))
    rz = drives.where(F.col("red_zone") == 1)
    return rz.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("red_zone_drives"),
        F.count(F.when(F.col("touchdown") == 1, 1)).alias("touchdown_drives")).withColumn(
        "td_rate", F.col("touchdown_drives") / F.col("red_zone_drives"))


def expected_points_table(spark: SparkSession, root: str) -> DataFrame:
    """Expected points by down, distance (1-99) and yards to the goal line."""
    lo, hi = EXPECTED_POINTS_DISTANCES
    pp = read_table(spark, root, "predicted_points", ["down", "distance", "yard_line", "predicted_points"])
    return pp.where(F.col("distance").between(lo, hi)).select(
        "down", "distance", F.col("yard_line").alias("yards_to_goal"),
        F.col("predicted_points").alias("expected_points"))


def with_expected_points(plays: DataFrame, ep: DataFrame) -> DataFrame:
    """Left lookup of the expected points of each play's starting situation.

    The lookup table is fixed in size (downs x distances x yard lines), so it
    is broadcast after a size check; it never grows with the plays.
    """
    return plays.join(broadcast_if_small(ep, MAX_EXPECTED_POINTS_ROWS),
                      ["down", "distance", "yards_to_goal"], "left")


def expected_points_before_play(spark: SparkSession, root: str) -> DataFrame:
    """Expected points of each current play's starting situation."""
    p = current_plays(spark, root).select("play_id", "game_id", "offense", "down", "distance",
                                          "yards_to_goal")
    out = with_expected_points(p, expected_points_table(spark, root))
    return out.select("play_id", "game_id", "offense", "down", "distance", "yards_to_goal",
                      "expected_points")


def play_expected_points_added(spark: SparkSession, root: str) -> DataFrame:
    """Expected points added by each current scrimmage-situation play.

    EP after a play is that of the next play with an EP, so timeouts and
    kickoffs are passed over: as it is when the same offense keeps the ball,
    its negative when possession changes.  A scoring play ends at its points,
    and the last play of a half or of overtime at 0.  Plays are ordered within
    the half by drive and play number; the next play is looked up in blocks of
    drives, so no task holds a whole game.
    """
    p = current_plays(spark, root).select(
        "play_id", "game_id", "season", "offense", "period", "drive_number", "play_number",
        "down", "distance", "yards_to_goal", "play_type")
    p = with_expected_points(p, expected_points_table(spark, root))
    return added_points(p)


def added_points(plays: DataFrame) -> DataFrame:
    """``expected_points_after`` and ``epa`` of plays with ``expected_points``."""
    half = F.when(F.col("period") <= 2, 1).when(F.col("period") <= 4, 2).otherwise(3)
    p = plays.where(F.col("expected_points").isNotNull()).withColumn("half", half)
    p = next_in_order(p, ["game_id", "half"], ["drive_number", "play_number", "play_id"],
                      ["offense", "expected_points"], block=DRIVES_PER_BLOCK)
    score = F.lit(None).cast("double")
    for play_type, pts in SCORE_POINTS.items():
        score = F.when(F.col("play_type") == play_type, F.lit(pts)).otherwise(score)
    after = (F.when(score.isNotNull(), score)
             .when(F.col("next_expected_points").isNull(), F.lit(0.0))
             .when(F.col("next_offense") == F.col("offense"), F.col("next_expected_points"))
             .otherwise(-F.col("next_expected_points")))
    return p.select(
        "play_id", "game_id", "season", "offense", "expected_points",
        after.alias("expected_points_after"),
        (after - F.col("expected_points")).alias("epa"))


def expected_points_added(spark: SparkSession, root: str) -> DataFrame:
    """Expected points added per play, aggregated per offense and season."""
    per_play = play_expected_points_added(spark, root).where(F.col("epa").isNotNull())
    return per_play.groupBy("season", F.col("offense").alias("team")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("epa").alias("total_epa"),
        F.avg("epa").alias("epa_per_play"),
        F.avg((F.col("epa") > 0).cast("int")).alias("positive_share"))


# Drive results, checked in this order against the play types seen in the drive.
DRIVE_RESULTS = (
    ("touchdown", ("Passing Touchdown", "Rushing Touchdown")),
    ("field goal", ("Field Goal Good",)),
    ("turnover", ("Pass Interception", "Pass Interception Return", "Interception Return Touchdown",
                  "Fumble Recovery (Opponent)", "Fumble Return Touchdown")),
    ("missed field goal", ("Field Goal Missed",)),
    ("punt", ("Punt", "Blocked Punt")),
    ("safety", ("Safety",)),
)


def drive_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per drive of the current plays: the :func:`drive_summaries`
    columns plus ``closest_yards_to_goal`` (the fewest yards to the goal line
    any of its plays started from) and ``defense`` (of its first snap).

    Plays and yards count snaps from scrimmage only, without what the defense
    returned; kickoffs, punts, kicks and timeouts are neither.  The drive
    starts at its first snap; without one it has no start, and the teams are
    those of its first play.

    One grouped aggregate by drive_id; the result is the first matching
    class in :data:`DRIVE_RESULTS`, else 'other'.  Columns a caller does not
    select are pruned from the aggregate.
    """
    return summarize_drives(current_plays(spark, root))


def summarize_drives(p: DataFrame) -> DataFrame:
    """The rows of :func:`drive_rows` from current plays."""
    snap = F.col("play_type").isin(*SNAP_PLAY_TYPES)
    gain = snap & ~F.col("play_type").isin(*RETURN_PLAY_TYPES)
    start = F.struct((~F.coalesce(snap, F.lit(False))).alias("other"), "play_number", "offense",
                     F.when(snap, F.col("yards_to_goal")).alias("yards_to_goal"), "defense")
    flags = [F.max(F.col("play_type").isin(*types).cast("int")).alias(f"_has_{i}")
             for i, (_, types) in enumerate(DRIVE_RESULTS)]
    d = p.groupBy("drive_id").agg(
        F.min("game_id").alias("game_id"),
        F.min("season").alias("season"),
        F.min(start).alias("_first"),
        F.count(F.when(snap, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(gain, F.col("yards_gained"))), F.lit(0)).alias("yards"),
        F.min("yards_to_goal").alias("closest_yards_to_goal"),
        *flags)
    result = F.lit("other")
    for i, (name, _) in reversed(list(enumerate(DRIVE_RESULTS))):
        result = F.when(F.col(f"_has_{i}") == 1, F.lit(name)).otherwise(result)
    return d.select("drive_id", "game_id", "season", F.col("_first.offense").alias("offense"),
                    "plays", "yards", F.col("_first.yards_to_goal").alias("start_yards_to_goal"),
                    result.alias("result"), "closest_yards_to_goal",
                    F.col("_first.defense").alias("defense"))


def drive_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per drive of the current plays: offense (of its first snap),
    snaps, yards gained on them, starting yards to the goal line and result
    (touchdown, field goal, turnover, missed field goal, punt, safety, other).
    """
    return drive_rows(spark, root).drop("closest_yards_to_goal", "defense")


# Points credited to a drive by its result.
DRIVE_POINTS = {"touchdown": 7, "field goal": 3}
# Width of a starting field-position band (yards to the goal line).
START_BAND_YARDS = 20


def drive_efficiency_by_start(spark: SparkSession, root: str) -> DataFrame:
    """Points per drive by starting field-position band, offense and season.

    Bands are 20 yards of starting distance to the goal line (1-20, 21-40,
    ...); a drive scores 7 for a touchdown and 3 for a field goal.
    """
    d = drive_summaries(spark, root).where(F.col("start_yards_to_goal").isNotNull())
    points = F.lit(0)
    for result, pts in DRIVE_POINTS.items():
        points = F.when(F.col("result") == result, F.lit(pts)).otherwise(points)
    lo = (F.floor((F.col("start_yards_to_goal") - 1) / START_BAND_YARDS) * START_BAND_YARDS + 1)
    return d.groupBy("season", F.col("offense").alias("team"), lo.cast("bigint").alias("start_band")).agg(
        F.count(F.lit(1)).alias("drives"),
        F.avg(points).alias("points_per_drive"),
        F.avg((F.col("result") == "touchdown").cast("int")).alias("touchdown_rate"),
        F.avg(F.col("result").isin(*DRIVE_POINTS).cast("int")).alias("score_rate"))
