"""Play-level filters and labels: the base of every team efficiency metric.

Each function is a ``DataFrame -> DataFrame`` step that chains with
``DataFrame.transform``; all of them are narrow (no shuffle) and compile into
one generated stage with the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Play types that count as scrimmage plays for efficiency metrics.
SCRIMMAGE_PLAY_TYPES = (
    "Rush", "Sack", "Pass Reception", "Pass Incompletion", "Fumble Recovery (Opponent)",
    "Passing Touchdown", "Rushing Touchdown", "Pass Interception Return",
    "Fumble Recovery (Own)", "Interception Return Touchdown", "Fumble Return Touchdown",
    "Safety",
)

# Play types that never count as a success, whatever the yardage.
FORCED_FAILURE_PLAY_TYPES = (
    "Sack", "Pass Incompletion", "Fumble Recovery (Opponent)", "Fumble Recovery (Own)",
    "Pass Interception", "Interception Return Touchdown", "Fumble Return Touchdown", "Safety",
)

# Largest score margin that is still competitive, by period (garbage-time cut).
COMPETITIVE_MARGIN_BY_PERIOD = {2: 36, 3: 26, 4: 20}

# Share of the distance to gain that makes a play successful, by down (3 = third or later).
SUCCESS_SHARE_BY_DOWN = {1: 0.5, 2: 0.7, 3: 1.0}

# Text markers of pass and run plays (case-sensitive substrings of play_text).
PASS_MARKER = "pass"
RUN_MARKER = "run"


def scrimmage_plays(plays: DataFrame) -> DataFrame:
    """Keep the scrimmage play types."""
    return plays.where(F.col("play_type").isin(*SCRIMMAGE_PLAY_TYPES))


def complete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any of ``subset`` (default: every column) is null or NaN."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def is_competitive() -> Column:
    margin = F.abs(F.col("defense_score") - F.col("offense_score"))
    cond = F.col("period") == 1
    for period, limit in COMPETITIVE_MARGIN_BY_PERIOD.items():
        cond = cond | ((F.col("period") == period) & (margin <= limit))
    return F.coalesce(cond, F.lit(False))


def competitive_plays(plays: DataFrame) -> DataFrame:
    """Remove garbage time: period 1, or periods 2-4 within the margin limits.

    Overtime and rows with a null score are dropped.
    """
    return plays.where(is_competitive())


def normalize_field_position(plays: DataFrame) -> DataFrame:
    """Rewrite ``yard_line`` and ``distance`` to the offense's view.

    Five ordered repairs, each seeing the previous result: mirror when the
    offense is the away team; 100 -> 99; 0 -> 1; distance 0 -> 1; mirror again
    when the line to gain lies past the goal line.
    """
    yl = F.when(F.col("offense") == F.col("away"), 100 - F.col("yard_line")).otherwise(F.col("yard_line"))
    yl = F.when(yl == 100, F.lit(99)).otherwise(yl)
    yl = F.when(yl == 0, F.lit(1)).otherwise(yl)
    dist = F.when(F.col("distance") == 0, F.lit(1)).otherwise(F.col("distance"))
    yl = F.when(yl + dist > 100, 100 - yl).otherwise(yl)
    return plays.withColumns({"yard_line": yl.cast("bigint"), "distance": dist.cast("bigint")})


def repair_distance(plays: DataFrame) -> DataFrame:
    """Distance 0 becomes 1, so the gain ratio is always defined."""
    dist = F.when(F.col("distance") == 0, F.lit(1)).otherwise(F.col("distance"))
    return plays.withColumn("distance", dist.cast("bigint"))


def gain_ratio(plays: DataFrame) -> DataFrame:
    """``yards_dist = yards_gained / distance`` as a double."""
    return plays.withColumn("yards_dist", F.try_divide(F.col("yards_gained").cast("double"),
                                                       F.col("distance").cast("double")))


def success_flag() -> Column:
    down, ratio = F.col("down"), F.col("yards_dist")
    by_yards = (
        ((down == 1) & (ratio >= SUCCESS_SHARE_BY_DOWN[1]))
        | ((down == 2) & (ratio >= SUCCESS_SHARE_BY_DOWN[2]))
        | ((down >= 3) & (ratio >= SUCCESS_SHARE_BY_DOWN[3]))
    )
    return (F.when(F.col("play_type").isin(*FORCED_FAILURE_PLAY_TYPES), F.lit(0))
            .when(F.coalesce(by_yards, F.lit(False)), F.lit(1))
            .otherwise(F.lit(0)))


def label_success(plays: DataFrame) -> DataFrame:
    """0/1 success by down threshold, forced to 0 for the failure play types."""
    return plays.withColumn("success", success_flag().cast("int"))


def situation() -> Column:
    """'standard' or 'passing' down situation; null otherwise (down 0)."""
    down, dist = F.col("down"), F.col("distance")
    standard = (down == 1) | ((down == 2) & (dist < 8)) | ((down >= 3) & (dist < 5))
    passing = ((down == 2) & (dist >= 8)) | ((down >= 3) & (dist >= 5))
    return F.when(standard, F.lit("standard")).when(passing, F.lit("passing"))


def standard_downs(plays: DataFrame) -> DataFrame:
    return plays.where(situation() == "standard")


def passing_downs(plays: DataFrame) -> DataFrame:
    return plays.where(situation() == "passing")


def label_text(plays: DataFrame) -> DataFrame:
    """Independent pass and run flags from the play text (a play can be both)."""
    return plays.withColumns({
        "pass_play": F.col("play_text").contains(PASS_MARKER),
        "run_play": F.col("play_text").contains(RUN_MARKER),
    })


LABEL_COLUMNS = (
    "play_id", "game_id", "season", "week", "offense", "defense", "play_type", "down",
    "distance", "yards_gained", "yards_dist", "ppa", "success", "pass_play", "run_play",
    "situation",
)


def label_plays(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Competitive scrimmage plays with success, pass, run and situation labels.

    Rows with a null or NaN in *any* column are dropped before anything else
    is derived, so this step must see the whole landed row.  ``keep`` names
    extra input columns to carry through (e.g. ``offense_conference``).
    """
    labelled = (plays
                .transform(scrimmage_plays)
                .transform(complete_rows)
                .transform(competitive_plays)
                .transform(repair_distance)
                .transform(gain_ratio)
                .transform(label_success)
                .transform(label_text)
                .withColumn("situation", situation()))
    return labelled.select(*LABEL_COLUMNS, *[c for c in keep if c not in LABEL_COLUMNS])


def is_complete(df: DataFrame) -> Column:
    """True when no column of the row is null and no real column is NaN
    (the row-wise form of :func:`complete_rows`)."""
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & F.col(f.name).isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(F.col(f.name))
    return cond


def label_flags(plays: DataFrame) -> DataFrame:
    """Every row kept, with ``counted`` (it is a labelled play) and its ``success``.

    Used where rows cannot be dropped, e.g. when a later landing must be able
    to replace a counted play with an uncounted one.
    """
    counted = (F.col("play_type").isin(*SCRIMMAGE_PLAY_TYPES) & is_complete(plays)
               & is_competitive())
    labelled = plays.transform(repair_distance).transform(gain_ratio).transform(label_success)
    return labelled.withColumns({
        "counted": F.coalesce(counted, F.lit(False)),
        "success": F.when(counted, F.col("success")).otherwise(F.lit(0)),
    })


def play_split(plays: DataFrame, split: str) -> DataFrame:
    """Pass or rush subset by the play text ('pass' / 'run', case-sensitive);
    'all' keeps every row.  A play can be in both subsets or in neither."""
    markers = {"pass": PASS_MARKER, "rush": RUN_MARKER}
    if split == "all":
        return plays
    if split not in markers:
        raise ValueError(f"split must be 'all', 'pass' or 'rush', not {split!r}")
    return plays.where(F.col("play_text").contains(markers[split]))


def successful_plays(plays: DataFrame) -> DataFrame:
    """Keep plays labelled as successes."""
    return plays.where(F.col("success") == 1)


def label_run_attempt(plays: DataFrame) -> DataFrame:
    """``run_attempt`` = 1 when the play text contains 'run', else 0."""
    return plays.withColumn("run_attempt", F.col("play_text").contains(RUN_MARKER).cast("int"))
