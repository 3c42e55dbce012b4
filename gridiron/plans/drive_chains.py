"""Drives as chains of plays: how each situation ends, and the play calls that recur."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.landing import latest_landing
from gridiron.operators.plays import scrimmage_plays
from gridiron.operators.series import next_in_order
from gridiron.sources.tables import read_table

PATTERN_SHARE, PATTERN_LENGTH = 0.02, 5

#: Most rows that PrefixSpan may hold in one task before it splits the work again.
PROJECTED_ROWS = 32_000_000


def absorption(steps: pd.DataFrame) -> pd.DataFrame:
    """Chance of each result from each state, from counted steps ``state, next_state,
    drive_result, n``.

    With the chances Q of steps between states and R of steps to a result, those of
    ending in it are the solution X of X = QX + R.  Results that no chain of steps
    reaches are left out, whatever rounding leaves of them.
    """
    states, at = np.unique(steps["state"].to_numpy(), return_inverse=True)
    ends = steps["drive_result"].notna().to_numpy()
    n = steps["n"].to_numpy(dtype=float)
    results, result = np.unique(steps["drive_result"][ends].to_numpy(dtype=str), return_inverse=True)
    total = np.bincount(at, n)
    q, r = np.zeros((len(states), len(states))), np.zeros((len(states), len(results)))
    np.add.at(q, (at[~ends], np.searchsorted(states, steps["next_state"][~ends].to_numpy())), n[~ends])
    np.add.at(r, (at[ends], result), n[ends])
    reached, before = r > 0, None
    while before is None or (reached != before).any():
        before, reached = reached, reached | ((q > 0).astype(float) @ reached > 0)
    chance = np.linalg.solve(np.eye(len(states)) - q / total[:, None], r / total[:, None])
    state, result = np.nonzero(reached)
    return pd.DataFrame({"down": states[state] // 100, "yards_to_goal": states[state] % 100, "drive_result": results[result],
                         "chance": chance[state, result], "plays": total[state].astype(int)})


def drive_state_chain(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each way a drive can end, from every down and distance to the goal.

    A drive is a chain of states that ends in its result.  Spark counts the steps;
    the chain has at most 396 states, so it is solved in one task.
    """
    drives = latest_landing(read_table(spark, root, "drives").select("drive_id", "drive_result", "landed_at"), "drive_id")
    result = F.upper(F.trim("drive_result"))
    drives = drives.select("drive_id", result.alias("drive_result")).where(F.col("drive_result") != "")
    plays = latest_landing(read_table(spark, root, "plays").select(
        "play_id", "drive_id", "play_number", "down", "yards_to_goal", "landed_at"), "play_id")
    plays = plays.where(F.col("down").between(1, 4) & F.col("yards_to_goal").between(1, 99)).select(
        "drive_id", "play_number", "play_id", (100 * F.col("down") + F.col("yards_to_goal")).alias("state"))
    steps = next_in_order(plays.join(drives, "drive_id"), ["drive_id"], ["play_number", "play_id"], ["state"])
    ends = F.when(F.col("next_state").isNull(), F.col("drive_result"))
    counted = steps.groupBy("state", "next_state", ends.alias("drive_result")).agg(F.count("*").alias("n"))
    return counted.groupBy().applyInPandas(
        absorption, "down bigint, yards_to_goal bigint, drive_result string, chance double, plays bigint")


def play_call_patterns(spark: SparkSession, root: str, min_share: float = PATTERN_SHARE,
                       max_length: int = PATTERN_LENGTH) -> DataFrame:
    """Sequences of up to ``max_length`` play types that at least ``min_share`` of all
    drives contain in this order, with other plays in between or not."""
    plays = latest_landing(read_table(spark, root, "plays").select(
        "play_id", "drive_id", "play_number", "play_type", "landed_at"), "play_id").transform(scrimmage_plays)
    calls = F.array_sort(F.collect_list(F.struct("play_number", "play_id", "play_type")))
    drives = plays.groupBy("drive_id").agg(calls.alias("calls")).select(
        F.transform("calls", lambda call: F.array(call["play_type"])).alias("sequence"))
    total = plays.select("drive_id").distinct().count()
    # The share is compared exactly below; a product of doubles could miss by one drive.
    mined = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=max_length,
                       maxLocalProjDBSize=PROJECTED_ROWS).findFrequentSequentialPatterns(drives)
    least = F.lit(Decimal(str(min_share))) * F.lit(total)
    return mined.where(F.col("freq") >= least).select(
        F.flatten("sequence").alias("pattern"), F.size("sequence").cast("bigint").alias("length"),
        F.col("freq").alias("drives"), (F.col("freq") / F.lit(max(total, 1))).alias("share"))
