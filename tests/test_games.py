import numpy as np
import pytest

from gridiron.plans import betting, games, win_probability
from gridiron.plans import games_sql as S
from gridiron.testing import assert_matches_sql

CASES = [
    (games.team_season_records, S.TEAM_SEASON_RECORDS_SQL),
    (games.conference_standings, S.CONFERENCE_STANDINGS_SQL),
    (games.home_field_advantage, S.HOME_FIELD_ADVANTAGE_SQL),
    (games.scoring_by_quarter, S.SCORING_BY_QUARTER_SQL),
    (games.head_to_head_records, S.HEAD_TO_HEAD_RECORDS_SQL),
    (games.pregame_elo_accuracy, S.PREGAME_ELO_ACCURACY_SQL),
    (betting.flatten_betting_lines, S.FLATTEN_BETTING_LINES_SQL),
    (betting.against_the_spread, S.AGAINST_THE_SPREAD_SQL),
    (betting.team_ats_records, S.TEAM_ATS_RECORDS_SQL),
    (betting.over_under_results, S.OVER_UNDER_RESULTS_SQL),
    (betting.consensus_spreads, S.CONSENSUS_SPREADS_SQL),
    (betting.largest_line_moves, S.LARGEST_LINE_MOVES_SQL),
    (games.close_game_records, S.CLOSE_GAME_RECORDS_SQL),
    (games.home_road_splits, S.HOME_ROAD_SPLITS_SQL),
    (betting.favorite_win_rates, S.FAVORITE_WIN_RATES_SQL),
    (games.pythagorean_expectation, S.PYTHAGOREAN_EXPECTATION_SQL),
    (win_probability.comeback_wins, S.COMEBACK_WINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_number_parsing_rules(spark):
    from pyspark.sql import functions as F
    from gridiron.functions.text import parse_decimal, parse_failed, parse_whole
    df = spark.createDataFrame([(" -3.5 ",), ("PK",), ("",), (None,), ("7",), ("1e2",), ("--",)], "t string")
    got = df.select(parse_decimal("t").alias("d"), parse_failed("t").alias("f"),
                    parse_whole("t").alias("w")).collect()
    assert [(r.d, r.f, r.w) for r in got] == [
        (-3.5, False, None), (None, True, None), (None, False, None), (None, False, None),
        (7.0, False, 7), (100.0, False, None), (None, True, None)]


def test_margin_ratings_solve_the_least_squares_problem(spark, sf001):
    """Compare with a dense least-squares solve built directly from the games."""
    out = {(r.season, r.team): r for r in games.margin_ratings(spark, sf001).collect()}
    played = games.played_games(spark, sf001).collect()
    seasons = {g.season for g in played}
    for season in seasons:
        gs = [g for g in played if g.season == season]
        teams = sorted({g.home_team for g in gs} | {g.away_team for g in gs})
        idx = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        rows, y = [], []
        for g in gs:
            row = np.zeros(n + 1)
            row[idx[g.home_team]] += 1
            row[idx[g.away_team]] -= 1
            row[n] = 0.0 if g.neutral_site else 1.0
            rows.append(row)
            y.append(g.home_points - g.away_points)
        # ridge on the ratings only: append sqrt(lambda) * I rows
        pen = np.hstack([np.sqrt(games.MARGIN_RIDGE) * np.eye(n), np.zeros((n, 1))])
        a = np.vstack([np.array(rows), pen])
        b = np.concatenate([np.array(y, dtype=float), np.zeros(n)])
        if not any(r[n] for r in rows):
            a = a[:, :n]
        sol = np.linalg.lstsq(a, b, rcond=None)[0]
        edge = sol[n] if a.shape[1] > n else 0.0
        for t in teams:
            r = out[(season, t)]
            assert abs(r.rating - sol[idx[t]]) < 1e-6
            assert abs(r.home_edge - edge) < 1e-6
            assert r.games == sum(1 for g in gs if t in (g.home_team, g.away_team))
