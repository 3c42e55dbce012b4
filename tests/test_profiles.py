import pytest
from pyspark.sql import functions as F

from gridiron.plans import profiles, profiles_sql
from gridiron.testing import assert_matches_sql

CASES = [
    (profiles.scrimmage_play_labels, profiles_sql.SCRIMMAGE_PLAY_LABELS_SQL),
    (profiles.team_profiles, profiles_sql.TEAM_PROFILES_SQL),
    (profiles.offense_success_rank, profiles_sql.OFFENSE_SUCCESS_RANK_SQL),
    (profiles.success_rate_by_side_split, profiles_sql.SUCCESS_RATE_BY_SIDE_SPLIT_SQL),
    (profiles.isoppp_by_side_split, profiles_sql.ISOPPP_BY_SIDE_SPLIT_SQL),
    (profiles.situational_run_rates, profiles_sql.SITUATIONAL_RUN_RATES_SQL),
    (profiles.competitive_plays, profiles_sql.COMPETITIVE_PLAYS_SQL),
    (profiles.normalized_field_position, profiles_sql.NORMALIZED_FIELD_POSITION_SQL),
    (profiles.conference_success_ranks, profiles_sql.CONFERENCE_SUCCESS_RANKS_SQL),
    (profiles.weekly_cumulative_success, profiles_sql.WEEKLY_CUMULATIVE_SUCCESS_SQL),
    (profiles.team_game_efficiency, profiles_sql.TEAM_GAME_EFFICIENCY_SQL),
    (profiles.success_by_down_distance, profiles_sql.SUCCESS_BY_DOWN_DISTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_rank_properties(spark, sf001):
    df = profiles.offense_success_rank(spark, sf001).collect()
    n = len(df)
    ranks = [r.o_success_rank for r in df]
    assert all(0 < r <= 1 for r in ranks)
    assert abs(sum(ranks) - (n + 1) / 2) < 1e-9
