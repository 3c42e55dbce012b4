from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridiron.operators.landing import latest_landing
from gridiron.operators.plays import scrimmage_plays
from gridiron.plans import drive_chains, game_flow, profiles
from gridiron.plans import game_flow_sql, profiles_sql
from gridiron.testing import assert_matches_sql

CASES = [
    (game_flow.play_stoppages, game_flow_sql.PLAY_STOPPAGES_SQL),
    (game_flow.lead_survival, game_flow_sql.LEAD_SURVIVAL_SQL),
    (profiles.situational_cube, profiles_sql.SITUATIONAL_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_success_intervals_are_those_of_resamples(spark, sf001):
    found = profiles.success_rate_intervals(spark, sf001).toPandas()
    assert ((0 <= found.low) & (found.low <= found.success_rate) & (found.success_rate <= found.high) & (found.high <= 1)).all()
    hits = (found.plays * found.success_rate).round()
    enough = found[(hits >= 10) & (found.plays - hits >= 10)]
    error = np.sqrt(enough.success_rate * (1 - enough.success_rate) / enough.plays)
    assert (np.abs(enough.low - enough.success_rate + 1.96 * error) <= 0.5 * error).all()
    assert (np.abs(enough.high - enough.success_rate - 1.96 * error) <= 0.5 * error).all()
    low, high = profiles.resampled_rates(np.array([10**9, 40, 5, 5]), np.array([3 * 10**8, 12, 0, 5]))
    drawn = np.random.default_rng(1).binomial(40, 0.3, 400_000) / 40
    assert (low[1], high[1]) == tuple(np.quantile(drawn, [0.025, 0.975]))
    assert high[0] - low[0] < 1e-4 and (low[2], high[2], low[3], high[3]) == (0, 0, 1, 1)


def test_drive_chain_by_hand_and_over_all_drives(spark, sf001):
    # From A half the plays lead to B and half score; from B a third lead back to A.
    steps = pd.DataFrame([(110, 220, None, 2), (110, None, "TD", 2), (220, 110, None, 1), (220, None, "PUNT", 2)],
                         columns=["state", "next_state", "drive_result", "n"])
    chance = {(r.down, r.drive_result): r.chance for r in drive_chains.absorption(steps).itertuples()}
    assert np.allclose([chance[1, "TD"], chance[1, "PUNT"], chance[2, "TD"], chance[2, "PUNT"]], [0.6, 0.4, 0.2, 0.8])
    found = drive_chains.drive_state_chain(spark, sf001).toPandas()
    assert np.allclose(found.groupby(["down", "yards_to_goal"]).chance.sum(), 1)
    assert (found.chance > 0).all() and found.drive_result.isin(["TD", "FG", "PUNT"]).any()


def test_play_patterns_equal_every_subsequence_counted(spark, sf0001):
    plays = latest_landing(spark.read.parquet(f"{sf0001}/plays.parquet"), "play_id").transform(scrimmage_plays)
    drives = [[t for _, _, t in sorted(r[0])] for r in plays.groupBy("drive_id").agg(
        F.collect_list(F.struct("play_number", "play_id", "play_type"))).select(F.col("collect_list(struct(play_number, play_id, play_type))")).collect()]
    counts = {}
    for drive in drives:
        for pattern in {p for k in (1, 2, 3) for p in combinations(drive, k)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    want = {p: n for p, n in counts.items() if 100 * n >= 5 * len(drives)}
    found = drive_chains.play_call_patterns(spark, sf0001, 0.05, 3).collect()
    assert {tuple(r.pattern): r.drives for r in found} == want
    assert all(r.length == len(r.pattern) and np.isclose(r.share, r.drives / len(drives)) for r in found)
