import datetime as dt
import random

import pytest

from gridiron.plans import elo, games


def sequential_elo(rows, k=elo.K_FACTOR, edge=elo.HOME_EDGE):
    """Straightforward replay, one game at a time, for comparison."""
    rating, out = {}, {}
    for g in sorted(rows, key=lambda r: (r.start_date, r.game_id)):
        rh = rating.get(g.home_team, elo.START_RATING)
        ra = rating.get(g.away_team, elo.START_RATING)
        e = 0.0 if g.neutral_site else edge
        exp = 1.0 / (1.0 + 10 ** ((ra - rh - e) / 400.0))
        s = 1.0 if g.home_points > g.away_points else 0.0 if g.home_points < g.away_points else 0.5
        rating[g.home_team] = rh + k * (s - exp)
        rating[g.away_team] = ra - k * (s - exp)
        for t in (g.home_team, g.away_team):
            n, _ = out.get((g.season, t), (0, None))
            out[(g.season, t)] = (n + 1, rating[t])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    played = games.played_games(spark, root).collect()
    want = sequential_elo(played)
    got = {(r.season, r.team): (r.games, r.elo_end) for r in elo.elo_replay(spark, root).collect()}
    assert set(got) == set(want)
    for key, (n, r) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - r) < 1e-6


def test_busy_team_over_many_blocks(spark):
    """9,000 games made up for the test; one team plays in a fifth of them."""
    rng = random.Random(1)
    rows = []
    for i in range(9_000):
        home, away = rng.sample(range(1, 200), 2)
        rows.append((i, dt.datetime(2014, 1, 1) + dt.timedelta(hours=7 * i), 2014 + i // 1000, f"t{0 if i % 5 == 0 else home}",
                     f"t{away}", i % 9 == 0, rng.randrange(50), rng.randrange(50)))
    played = spark.createDataFrame(rows, "game_id bigint, start_date timestamp, season bigint, home_team string, away_team string, "
                                         "neutral_site boolean, home_points bigint, away_points bigint")
    want = sequential_elo(played.collect())
    got = {(r.season, r.team): (r.games, r.elo_end) for r in elo.replay_games(spark, played, block_games=2_000).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == n and abs(got[k][1] - r) < 1e-6 for k, (n, r) in want.items())
