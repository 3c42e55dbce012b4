"""Team seasons with the most similar efficiency profile."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.profiles import PROFILE_METRICS
from gridiron.plans.profiles import team_profiles_by_season

RANKS = [rank for _, rank, *_ in PROFILE_METRICS if rank]
# Rows are dealt into this many blocks; a task compares two blocks.
BLOCKS = 8
# Rows of the first block that a task compares at a time, which bounds its memory.
STEP = 256
PAIR_DDL = "season bigint, team string, similar_season bigint, similar_team string, distance double"


def _nearest_in_block(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Python orders strings by code point; equal distances keep this order.
        others = rows[~rows["asks"]].sort_values(["season", "team"])
        asking = rows[rows["asks"]]
        theirs, names = others[RANKS].to_numpy(float), others[["season", "team"]].to_numpy(object)
        found = []
        for at in range(0, len(asking), STEP):
            part = asking.iloc[at:at + STEP]
            mine = part[RANKS].to_numpy(float)
            squares = np.zeros((len(mine), len(theirs)))
            for i in range(len(RANKS)):
                squares += (mine[:, i, None] - theirs[None, :, i]) ** 2
            distances = np.round(np.sqrt(squares), 9)
            # One more than asked for, as a row also finds itself.
            order = np.argsort(distances, axis=1, kind="stable")[:, :k + 1]
            for (season, team), line, best in zip(part[["season", "team"]].itertuples(index=False), distances, order):
                found += [(season, team, *names[j], line[j]) for j in best if (season, team) != tuple(names[j])]
        return pd.DataFrame(found, columns=["season", "team", "similar_season", "similar_team", "distance"])
    return run


def nearest_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """The ``k`` other rows nearest to each row of ``profiles`` over all ranks.

    Every row goes once to each block as the one that asks and once as a
    candidate.  Tasks keep the ``k`` best of their block; a window keeps the
    ``k`` best of all.  Rows that lack a rank take no part.
    """
    rows = profiles.select("season", "team", *RANKS).na.drop(subset=RANKS)
    own = F.pmod(F.xxhash64("season", "team"), F.lit(BLOCKS)).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    dealt = dealt.select("season", "team", *RANKS, F.inline(F.array(
        F.struct(F.col("own").alias("left"), F.col("other").alias("right"), F.lit(True).alias("asks")),
        F.struct(F.col("other").alias("left"), F.col("own").alias("right"), F.lit(False).alias("asks")))))
    pairs = dealt.groupBy("left", "right").applyInPandas(_nearest_in_block(k), PAIR_DDL)
    place = F.row_number().over(Window.partitionBy("season", "team").orderBy("distance", "similar_season", "similar_team"))
    return pairs.withColumn("place", place.cast("bigint")).where(F.col("place") <= k).select(
        "season", "team", "place", "similar_season", "similar_team", "distance")


def similar_team_seasons(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each team's season the ``k`` team seasons most alike in efficiency."""
    return nearest_profiles(team_profiles_by_season(spark, root), k)
