import pytest
from pyspark.sql import functions as F

from gridiron.operators import nested
from gridiron.plans import datasets as D
from gridiron.plans import datasets_sql as S
from gridiron.testing import assert_matches_sql

CASES = [
    (D.season_plays, S.SEASON_PLAYS_SQL),
    (D.predicted_points_by_down, S.PREDICTED_POINTS_BY_DOWN_SQL),
    (D.player_game_logs, S.PLAYER_GAME_LOGS_SQL),
    (D.betting_lines_by_week, S.BETTING_LINES_BY_WEEK_SQL),
    (D.game_info, S.GAME_INFO_SQL),
    (D.team_recruiting_classes, S.TEAM_RECRUITING_CLASSES_SQL),
    (D.player_recruits, S.PLAYER_RECRUITS_SQL),
    (D.game_win_probability, S.GAME_WIN_PROBABILITY_SQL),
    (D.player_usage_flat, S.PLAYER_USAGE_FLAT_SQL),
    (D.player_play_stats_for_game, S.PLAYER_PLAY_STATS_FOR_GAME_SQL),
    (D.season_player_play_stats, S.SEASON_PLAYER_PLAY_STATS_SQL),
    (D.box_section_rows, S.BOX_SECTION_ROWS_SQL),
    (D.player_box_usage_rows, S.PLAYER_BOX_USAGE_ROWS_SQL),
    (D.team_box_score, S.TEAM_BOX_SCORE_SQL),
    (D.player_box_score, S.PLAYER_BOX_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_week_range_edges(spark, sf001):
    one = D.season_plays(spark, sf001, 2019, "regular", 5, None).select("week").distinct()
    assert [r.week for r in one.collect()] in ([5], [])
    assert D.season_plays(spark, sf001, 2019, "regular", 5, 5).count() == 0
    assert D.season_plays(spark, sf001, 2019, "Regular").count() == 0


def test_optional_filters_treat_zero_and_empty_as_values(spark, sf001):
    assert D.game_info(spark, sf001, team="").count() == 0
    assert D.player_play_stats_for_game(spark, sf001, week=0).count() == 0
    games = D.game_info(spark, sf001)
    some = games.select("home_team").first()
    if some:
        both = D.game_info(spark, sf001, team=some.home_team).collect()
        assert all(some.home_team in (r.home_team, r.away_team) for r in both)


def test_scan_filters_reach_parquet(spark, sf001):
    plan = D.season_plays(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(season,2019)" in plan


def test_flatten_struct_names_deeper_leaves_and_rejects_clashes(spark):
    df = spark.createDataFrame(
        [(1, (0.5, (0.25, 0.75))), (2, None)],
        "id int, usage struct<overall:double, downs:struct<standard:double, passing:double>>")
    flat = nested.flatten_struct(df, "usage")
    assert flat.columns == ["id", "overall", "downs_standard", "downs_passing"]
    assert sorted(map(tuple, flat.collect())) == [(1, 0.5, 0.25, 0.75), (2, None, None, None)]
    clash = spark.createDataFrame([(1.0, (0.5,))], "overall double, usage struct<overall:double>")
    with pytest.raises(ValueError):
        nested.flatten_struct(clash, "usage")


def test_zip_sections_pads_by_position(spark):
    df = spark.createDataFrame(
        [(1, [("a", 1.0), ("b", 2.0)], [("b", 9.0)]), (2, None, [("c", 3.0)])],
        "game_id int, s1 array<struct<team:string, v:double>>, s2 array<struct<team:string, w:double>>")
    z = nested.zip_sections(df, ["s1", "s2"])
    got = sorted((r.game_id, r._pos, r.s1 and r.s1.team, r.s2 and r.s2.team) for r in z.collect())
    assert got == [(1, 0, "a", "b"), (1, 1, "b", None), (2, 0, None, "c")]


def test_player_box_score_full_match_inside_rows(spark):
    ppa_t = "struct<player:string, team:string, position:string, average:struct<total:double>, cumulative:struct<total:double>>"
    use_t = "struct<player:string, team:string, position:string, total:double>"
    df = spark.createDataFrame(
        [(1, ([("A", "X", "QB", (1.0,), (2.0,)), ("B", "X", "RB", (0.5,), (0.5,))],
              [("A", "X", "QB", 0.3), ("C", "Y", "WR", 0.2), ("A", "X", "QB", 0.1)]))],
        f"game_id int, players struct<ppa:array<{ppa_t}>, usage:array<{use_t}>>")
    out = nested.player_box_score(df)
    got = sorted((r.player, r.team, r.total) for r in out.collect())
    assert got == [("A", "X", 0.1), ("A", "X", 0.3), ("B", "X", None), ("C", None, 0.2)]
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
