import pytest

from gridiron.plans import players, win_probability
from gridiron.plans import players_sql as S
from gridiron.testing import assert_matches_sql

CASES = [
    (players.player_season_play_totals, S.PLAYER_SEASON_PLAY_TOTALS_SQL),
    (players.player_explosive_plays, S.PLAYER_EXPLOSIVE_PLAYS_SQL),
    (players.parse_player_game_stats, S.PARSE_PLAYER_GAME_STATS_SQL),
    (players.player_season_box_totals, S.PLAYER_SEASON_BOX_TOTALS_SQL),
    (players.rushing_yards_reconciliation, S.RUSHING_YARDS_RECONCILIATION_SQL),
    (players.usage_leaders, S.USAGE_LEADERS_SQL),
    (players.usage_garbage_time_delta, S.USAGE_GARBAGE_TIME_DELTA_SQL),
    (players.player_usage_vs_box, S.PLAYER_USAGE_VS_BOX_SQL),
    (players.returning_production, S.RETURNING_PRODUCTION_SQL),
    (win_probability.win_probability_added, S.WIN_PROBABILITY_ADDED_SQL),
    (win_probability.top_swing_plays, S.TOP_SWING_PLAYS_SQL),
    (win_probability.win_probability_volatility, S.WIN_PROBABILITY_VOLATILITY_SQL),
    (win_probability.win_probability_calibration, S.WIN_PROBABILITY_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_stat_text_parsing(spark):
    df = spark.createDataFrame([(" 14/22 ",), ("7.5",), ("--",), ("",), (None,), ("3",), ("a/b",)],
                               "stat string")
    got = [tuple(r) for r in players.parse_stat_text(df).select("value", "made", "attempted").collect()]
    assert got == [(14.0, 14, 22), (7.5, None, None), (None, None, None), (None, None, None),
                   (None, None, None), (3.0, None, None), (None, None, None)]


def test_next_in_order_matches_lead_across_blocks(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from gridiron.operators.series import next_in_order
    rows = [(g, n, float(n) if n % 7 else None) for g in (1, 2) for n in range(0, 60, 1 + g)]
    rows += [(3, 5, 1.0)]
    df = spark.createDataFrame(rows, "g long, n long, v double")
    got = next_in_order(df, ["g"], "n", ["v"], block=4).select("g", "n", "next_v")
    want = df.select("g", "n", F.lead("v").over(Window.partitionBy("g").orderBy("n")).alias("next_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
