import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from gridiron.plans import forecasts, forecasts_sql, similar
from gridiron.sources.tables import GAMES_DDL, PLAYS_DDL, read_table, schema_of
from gridiron.testing import assert_matches_sql

# The games and plays built here are made up for the tests.


def _rows(spark, ddl, rows):
    names = schema_of(ddl).fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def _game(game_id, home, away, day, points=None, week=1, season=2020, season_type="regular", neutral=True):
    return dict(game_id=game_id, season=season, week=week, season_type=season_type, home_team=home, away_team=away,
                start_date=dt.datetime(season, 9, day), completed=points is not None, neutral_site=neutral,
                home_points=points[0] if points else None, away_points=points[1] if points else None,
                landed_at=dt.datetime(season, 12, 1))


def _play(play_id, game_id, yards, landed, season=2020, ppa=0.5):
    return dict(play_id=play_id, game_id=game_id, drive_id=1, drive_number=1, play_number=play_id, season=season, week=1,
                season_type="regular", offense="A", offense_conference="x", defense="B", defense_conference="x", home="A",
                away="B", offense_score=0, defense_score=0, period=1, clock=(1, 1), offense_timeouts=3, defense_timeouts=3,
                yard_line=50, yards_to_goal=50, down=1, distance=10, yards_gained=yards, scoring=False, play_type="Rush",
                play_text="run", ppa=ppa, wallclock=landed, landed_at=landed)


def test_matchup_features_equal_a_plain_pairing(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(forecasts.pregame_matchup_features(spark, root), root, forecasts_sql.PREGAME_MATCHUP_FEATURES_SQL)


def test_only_versions_landed_before_the_start_count(spark):
    def at(day):
        return dt.datetime(2020, 9, day)
    games = _rows(spark, GAMES_DDL, [_game(1, "A", "B", 1), _game(2, "B", "A", 10), _game(3, "A", "C", 20)])
    first, corrected = _play(1, 1, 9, at(2)), _play(1, 1, 0, at(15))
    plays = _rows(spark, PLAYS_DDL, [
        first, first, corrected,              # a repeat, then a correction between the second and third game
        _play(2, 1, 8, at(10), ppa=0.25),     # landed at the second game's start: too late for it
        _play(3, 3, 8, at(3)),                # the third game's own play, landed early
        _play(4, 1, 8, at(3), season=2019)])
    got = {r.game_id: r for r in forecasts.matchup_features(games, plays).collect()}
    assert (got[1].home_plays, got[1].home_success, got[1].away_plays_faced) == (0, None, 0)
    # The second game sees the first version of play 1, and the third game's play.
    assert (got[2].away_plays, got[2].away_success, got[2].away_isoppp) == (2, 1.0, 0.5)
    assert (got[2].home_plays, got[2].home_plays_faced, got[2].home_success_allowed) == (0, 2, 1.0)
    # The third sees the correction, a failure, and play 2.
    assert (got[3].home_plays, got[3].home_success, got[3].home_isoppp) == (2, 0.5, 0.25)
    assert (got[3].away_plays, got[3].away_isoppp_allowed) == (0, None)


def test_margins_beat_the_mean_and_use_nothing_from_the_game(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    games = forecasts._current_games(spark, root)
    lines = read_table(spark, root, "betting_lines")
    rows = forecasts.margin_rows(games, lines)
    predicted = {r.game_id: r.predicted_margin for r in forecasts.predict_margins(rows).collect()}
    played = rows.where("margin is not null").select("game_id", "season", "margin").collect()
    last = max(r.season for r in played)
    earlier = [r.margin for r in played if r.season < last]
    test = [r for r in played if r.season == last]
    mean = sum(earlier) / len(earlier)
    assert set(predicted) == {r.game_id for r in rows.where(F.col("season") == last).collect()}
    assert all(math.isfinite(p) for p in predicted.values()) and len(test) >= 50
    error = sum((predicted[r.game_id] - r.margin) ** 2 for r in test)
    assert error ** 0.5 <= 0.95 * sum((mean - r.margin) ** 2 for r in test) ** 0.5


def test_no_margins_without_earlier_seasons(spark, sf001):
    games = _rows(spark, GAMES_DDL, [_game(1, "A", "B", 1, (7, 3)), _game(2, "A", "B", 8)])
    rows = forecasts.margin_rows(games, read_table(spark, sf001, "betting_lines").limit(0))
    assert forecasts.predict_margins(rows).collect() == []
    # The first game's own result is not part of its row, but of the second's.
    assert {r.game_id: r.form for r in rows.collect()} == {1: 0.0, 2: pytest.approx(8 / 5)}


@pytest.mark.parametrize("target", [0, 1, 2, 3, 9])
def test_win_forecast_equals_all_outcomes(spark, target):
    games = _rows(spark, GAMES_DDL, [
        _game(1, "A", "B", 1, (7, 3), season=2019), _game(2, "A", "B", 1, (7, 3)), _game(3, "A", "C", 2, (7, 7)),
        _game(4, "A", "B", 9, (0, 50), week=2), _game(5, "C", "A", 10, week=3, neutral=False), _game(6, "A", "D", 11, week=3),
        _game(7, "A", "B", 28, (0, 3), week=9, season_type="postseason")])
    got = {r.team: r for r in forecasts.forecast_wins(spark, games, 2020, 1, target).collect()}
    rating = {t: 1500.0 for t in "ABCD"}
    for home, away, result in (("A", "B", 1), ("A", "B", 1), ("A", "C", 0.5)):
        change = 20 * (result - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400)))
        rating[home] += change
        rating[away] -= change

    def chance(us, them, edge=0):
        return 1 / (1 + 10 ** ((rating[them] - rating[us] - edge) / 400))
    chances = [chance("A", "B"), 1 - chance("C", "A", 55), chance("A", "D")]
    reached = sum(math.prod(p if won else 1 - p for p, won in zip(chances, outcome))
                  for outcome in itertools.product((0, 1), repeat=3) if 1 + sum(outcome) >= target)
    assert set(got) == set("ABCD")
    assert (got["A"].wins, got["A"].remaining, got["B"].wins, got["D"].remaining) == (1, 3, 0, 1)
    assert got["A"].expected_wins == pytest.approx(1 + sum(chances))
    assert got["A"].target_chance == pytest.approx(reached)


def test_similar_team_seasons_equal_all_pairs(spark, sf001):
    assert_matches_sql(similar.similar_team_seasons(spark, sf001), sf001, forecasts_sql.SIMILAR_TEAM_SEASONS_SQL)


def test_equal_profiles_are_placed_by_season_and_name(spark):
    ranks = ", ".join(f"{r} double" for r in similar.RANKS)
    rows = [(2021, "b", *[0.5] * 12), (2020, "é", *[0.5] * 12), (2020, "z", *[0.5] * 12), (2020, "x", None, *[0.5] * 11)]
    got = similar.nearest_profiles(spark.createDataFrame(rows, f"season bigint, team string, {ranks}"), 2).collect()
    assert sorted((r.season, r.team, r.place, r.similar_season, r.similar_team, r.distance) for r in got) == [
        (2020, "z", 1, 2020, "é", 0.0), (2020, "z", 2, 2021, "b", 0.0),
        (2020, "é", 1, 2020, "z", 0.0), (2020, "é", 2, 2021, "b", 0.0),
        (2021, "b", 1, 2020, "z", 0.0), (2021, "b", 2, 2020, "é", 0.0)]
