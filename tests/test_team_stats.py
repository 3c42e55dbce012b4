import datetime as dt

import pytest

from gridiron.plans import games, team_stats, team_stats_sql
from gridiron.sources.tables import read_table, table_path
from gridiron.testing import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (team_stats.turnover_margin, team_stats_sql.TURNOVER_MARGIN_SQL),
    (team_stats.explosive_play_rates, team_stats_sql.EXPLOSIVE_PLAY_RATES_SQL),
    (team_stats.scoring_opportunities, team_stats_sql.SCORING_OPPORTUNITIES_SQL),
    (team_stats.field_position_margin, team_stats_sql.FIELD_POSITION_MARGIN_SQL),
    (team_stats.defensive_havoc, team_stats_sql.DEFENSIVE_HAVOC_SQL),
    (team_stats.fourth_down_decisions, team_stats_sql.FOURTH_DOWN_DECISIONS_SQL),
    (team_stats.offensive_pace, team_stats_sql.OFFENSIVE_PACE_SQL),
])
def test_team_stats_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def _plays_root(spark, sf0001, scratch, rows):
    """A dataset root holding only a plays table built from ``rows`` (dicts of
    the columns a test cares about; the rest stay null)."""
    schema = read_table(spark, sf0001, "plays").schema
    t0 = dt.datetime(2020, 1, 1)
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in schema.fields}
        base.update(play_id=i + 1, landed_at=t0, season=2020, game_id=1)
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    spark.createDataFrame(full, schema).write.parquet(table_path(scratch, "plays"))
    return scratch


def test_explosive_thresholds_and_sides(spark, sf0001, scratch):
    def play(kind, yards, **kw):
        return dict(offense="A", defense="B", play_type=kind, yards_gained=yards, **kw)
    root = _plays_root(spark, sf0001, scratch, [
        play("Rush", 9), play("Rush", 10), play("Rushing Touchdown", 45),
        play("Pass Reception", 19), play("Passing Touchdown", 20), play("Sack", -8),
        play("Punt", 40), play("Rush", None),
        # a re-sent play: the later landing (a 2-yard run) replaces the 30-yard one
        play("Rush", 30, play_id=100), play("Rush", 2, play_id=100,
                                            landed_at=dt.datetime(2020, 2, 1)),
    ])
    got = {r.side: r for r in team_stats.explosive_play_rates(spark, root).collect()}
    off, dfn = got["offense"], got["defense"]
    assert (off.team, dfn.team) == ("A", "B")
    assert (off.rushes, off.explosive_rushes, off.dropbacks, off.explosive_passes) == (4, 2, 3, 1)
    assert off.explosive_rate == pytest.approx(3 / 7)
    assert (dfn.rushes, dfn.explosive_rushes, dfn.dropbacks, dfn.explosive_passes) == (4, 2, 3, 1)


def test_turnover_margin_counts_both_sides(spark, sf0001, scratch):
    root = _plays_root(spark, sf0001, scratch, [
        dict(offense="A", defense="B", play_type="Pass Interception Return", game_id=1),
        dict(offense="A", defense="B", play_type="Fumble Recovery (Opponent)", game_id=1),
        dict(offense="B", defense="A", play_type="Interception Return Touchdown", game_id=1),
        dict(offense="B", defense="A", play_type="Fumble Recovery (Own)", game_id=1),
        dict(offense="A", defense="C", play_type="Rush", game_id=2),
    ])
    got = {r.team: r for r in team_stats.turnover_margin(spark, root).collect()}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a.games, a.interceptions_thrown, a.fumbles_lost, a.takeaways, a.margin) == (2, 1, 1, 1, -1)
    assert a.margin_per_game == pytest.approx(-0.5)
    assert (b.games, b.giveaways, b.takeaways, b.margin) == (1, 1, 2, 1)
    assert (c.games, c.giveaways, c.takeaways, c.margin) == (1, 0, 0, 0)


def test_scoring_opportunity_needs_a_play_inside_the_forty(spark, sf0001, scratch):
    def play(drive, number, ytg, kind):
        return dict(drive_id=drive, play_number=number, offense="A", defense="B",
                    yards_to_goal=ytg, play_type=kind, yards_gained=0)
    root = _plays_root(spark, sf0001, scratch, [
        play(1, 1, 75, "Rush"), play(1, 2, 40, "Rush"), play(1, 3, 30, "Field Goal Good"),
        play(2, 1, 80, "Rush"), play(2, 2, 41, "Punt"),
        play(3, 1, 60, "Passing Touchdown"),
        play(4, 1, 20, "Rush"), play(4, 2, 10, "Rushing Touchdown"),
    ])
    (r,) = team_stats.scoring_opportunities(spark, root).collect()
    assert (r.drives, r.opportunities, r.opportunity_points) == (4, 2, 10)
    assert r.points_per_opportunity == pytest.approx(5.0)


def test_field_position_margin_sees_both_sides(spark, sf0001, scratch):
    def play(drive, number, off, dfn, ytg):
        return dict(drive_id=drive, play_number=number, offense=off, defense=dfn,
                    yards_to_goal=ytg, play_type="Rush", yards_gained=1)
    root = _plays_root(spark, sf0001, scratch, [
        play(1, 1, "A", "B", 75), play(1, 2, "A", "B", 74),
        play(2, 1, "B", "A", 50), play(3, 1, "A", "B", 65), play(4, 1, "B", "C", 80),
    ])
    got = {r.team: r for r in team_stats.field_position_margin(spark, root).collect()}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a.drives, a.start, a.opponent_drives, a.opponent_start) == (2, 70.0, 1, 50.0)
    assert a.margin == pytest.approx(-20.0)
    assert (b.drives, b.start, b.opponent_drives, b.opponent_start) == (2, 65.0, 2, 70.0)
    assert (c.drives, c.start, c.opponent_drives, c.opponent_start, c.margin) == (0, None, 1, 80.0, None)


def test_defensive_havoc_counts_each_play_once(spark, sf0001, scratch):
    def play(kind, yards):
        return dict(offense="A", defense="B", play_type=kind, yards_gained=yards)
    root = _plays_root(spark, sf0001, scratch, [
        play("Sack", -7), play("Rush", -2), play("Rush", 0), play("Pass Interception", 0),
        play("Fumble Recovery (Own)", -1), play("Pass Reception", -3), play("Punt", 40),
        play("Rushing Touchdown", 3),
    ])
    (r,) = team_stats.defensive_havoc(spark, root).collect()
    assert (r.plays, r.sacks, r.interceptions, r.forced_fumbles, r.run_stops_for_loss) == (7, 1, 1, 1, 1)
    assert r.havoc_plays == 4 and r.havoc_rate == pytest.approx(4 / 7)


def test_fourth_down_conversions_exclude_turnovers(spark, sf0001, scratch):
    def play(kind, dist, yards, down=4):
        return dict(offense="A", defense="B", down=down, distance=dist, play_type=kind,
                    yards_gained=yards)
    root = _plays_root(spark, sf0001, scratch, [
        play("Rush", 1, 1), play("Pass Reception", 5, 4), play("Rushing Touchdown", 3, 3),
        play("Fumble Recovery (Opponent)", 2, 5), play("Punt", 8, 40),
        play("Field Goal Good", 6, 0), play("Penalty", 4, 5), play("Rush", 1, 9, down=3),
    ])
    (r,) = team_stats.fourth_down_decisions(spark, root).collect()
    assert (r.fourth_downs, r.go_attempts, r.punts, r.field_goal_attempts) == (6, 4, 1, 1)
    assert r.conversions == 2 and r.conversion_rate == pytest.approx(0.5)
    assert r.short_fourth_downs == 2 and r.short_go_rate == pytest.approx(1.0)


def test_offensive_pace_counts_snaps_per_game(spark, sf0001, scratch):
    def play(game, kind):
        return dict(offense="A", defense="B", game_id=game, play_type=kind)
    root = _plays_root(spark, sf0001, scratch, [
        play(1, "Rush"), play(1, "Pass Incompletion"), play(1, "Punt"), play(1, "Sack"),
        play(2, "Pass"), play(2, "Kickoff"),
    ])
    (r,) = team_stats.offensive_pace(spark, root).collect()
    assert (r.games, r.snaps, r.most_snaps) == (2, 4, 3)
    assert r.snaps_per_game == pytest.approx(2.0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_strength_of_schedule_averages_opponent_ratings(spark, request, which):
    """Brute force from the ratings and the played games."""
    sf001 = request.getfixturevalue(which)
    ratings = {(r.season, r.team): r.rating for r in games.margin_ratings(spark, sf001).collect()}
    opponents = {}
    for g in games.played_games(spark, sf001).collect():
        opponents.setdefault((g.season, g.home_team), []).append(g.away_team)
        opponents.setdefault((g.season, g.away_team), []).append(g.home_team)
    got = team_stats.strength_of_schedule(spark, sf001).collect()
    assert len(got) == len(opponents)
    for r in got:
        opp = opponents[(r.season, r.team)]
        assert r.games == len(opp)
        assert r.rating == pytest.approx(ratings[(r.season, r.team)], abs=1e-9)
        expected = sum(ratings[(r.season, o)] for o in opp) / len(opp)
        assert r.opponent_rating == pytest.approx(expected, rel=1e-9, abs=1e-9)
    by_season = {}
    for r in got:
        by_season.setdefault(r.season, []).append(r.opponent_rating)
    for r in got:
        harder = sum(1 for x in by_season[r.season] if x > r.opponent_rating)
        assert r.schedule_rank == harder + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conference_strength_from_ratings_and_games(spark, request, which):
    """Brute force from the ratings and the played games."""
    sf001 = request.getfixturevalue(which)
    ratings = {(r.season, r.team): r.rating for r in games.margin_ratings(spark, sf001).collect()}
    conf, nc = {}, {}
    for g in games.played_games(spark, sf001).collect():
        for team, c, pf, pa in ((g.home_team, g.home_conference, g.home_points, g.away_points),
                                (g.away_team, g.away_conference, g.away_points, g.home_points)):
            if c is None:
                continue
            key = (g.season, team)
            conf[key] = max(conf.get(key, c), c)
            rec = nc.setdefault(key, [0, 0, 0])
            if g.conference_game is False:
                rec[0] += 1
                rec[1] += pf > pa
                rec[2] += pf < pa
    expected = {}
    for (season, team), c in conf.items():
        e = expected.setdefault((season, c), [[], 0, 0, 0])
        e[0].append(ratings[(season, team)])
        for i in range(3):
            e[i + 1] += nc[(season, team)][i]
    got = team_stats.conference_strength(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        rs, n, w, lost = expected[(r.season, r.conference)]
        assert r.teams == len(rs)
        assert r.mean_rating == pytest.approx(sum(rs) / len(rs), rel=1e-9, abs=1e-9)
        assert (r.non_conference_games, r.non_conference_wins, r.non_conference_losses) == (n, w, lost)
        assert r.non_conference_win_share == (pytest.approx(w / n) if n else None)
        better = sum(1 for x in got if x.season == r.season and x.mean_rating > r.mean_rating)
        assert r.strength_rank == better + 1
