"""Reference SQL (DuckDB dialect) for the game-result and betting jobs."""

CURRENT_PLAYED_GAMES_CTE = """
current_games AS (
  SELECT * EXCLUDE (landing_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) AS landing_rank
    FROM games)
  WHERE landing_rank = 1
),
played AS (
  SELECT * FROM current_games
  WHERE completed AND home_points IS NOT NULL AND away_points IS NOT NULL
)"""

_SIDES_CTE = """
sides AS (
  SELECT game_id, season, season_type, conference_game, neutral_site, home_team AS team,
         home_conference AS conference, home_points AS pf, away_points AS pa,
         home_line_scores AS ls FROM played
  UNION ALL
  SELECT game_id, season, season_type, conference_game, neutral_site, away_team AS team,
         away_conference AS conference, away_points AS pf, home_points AS pa,
         away_line_scores AS ls FROM played
)"""

TEAM_SEASON_RECORDS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{_SIDES_CTE}
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties,
       sum(pf)::BIGINT AS points_for, sum(pa)::BIGINT AS points_against
FROM sides GROUP BY season, team
"""

CONFERENCE_STANDINGS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{_SIDES_CTE},
t AS (
  SELECT season, conference, team, count(*) FILTER (WHERE pf > pa) AS conf_wins,
         count(*) FILTER (WHERE pf < pa) AS conf_losses
  FROM sides WHERE season_type = 'regular' AND conference_game AND conference IS NOT NULL
  GROUP BY season, conference, team
),
p AS (SELECT *, CASE WHEN conf_wins + conf_losses > 0
                     THEN conf_wins / (conf_wins + conf_losses) END AS win_pct FROM t)
SELECT season, conference, team, conf_wins, conf_losses, win_pct,
       (1 + (SELECT count(*) FROM p q WHERE q.season = p.season AND q.conference = p.conference
             AND (q.win_pct > p.win_pct OR (p.win_pct IS NULL AND q.win_pct IS NOT NULL))))::INTEGER AS place
FROM p
"""

HOME_FIELD_ADVANTAGE_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE}
SELECT season, count(*) AS games, avg(home_points - away_points) AS mean_home_margin,
       avg(CASE WHEN home_points > away_points THEN 1 ELSE 0 END) AS home_win_share
FROM played WHERE NOT neutral_site GROUP BY season
"""

SCORING_BY_QUARTER_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{_SIDES_CTE}
SELECT season, team, count(*) AS games,
       avg(ls[1]) AS avg_q1, avg(ls[2]) AS avg_q2, avg(ls[3]) AS avg_q3, avg(ls[4]) AS avg_q4,
       sum(coalesce(list_sum(ls[5:]), 0))::BIGINT AS overtime_points
FROM sides WHERE ls IS NOT NULL GROUP BY season, team
"""

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},
pairs AS (
  SELECT CASE WHEN home_team < away_team THEN home_team ELSE away_team END AS team_a,
         CASE WHEN home_team < away_team THEN away_team ELSE home_team END AS team_b,
         CASE WHEN home_team < away_team THEN home_points ELSE away_points END AS pa,
         CASE WHEN home_team < away_team THEN away_points ELSE home_points END AS pb,
         season
  FROM played
)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE pa > pb) AS team_a_wins,
       count(*) FILTER (WHERE pa < pb) AS team_b_wins, count(*) FILTER (WHERE pa = pb) AS ties,
       max(season) AS last_season
FROM pairs GROUP BY team_a, team_b
"""

PREGAME_ELO_ACCURACY_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE}
SELECT season, count(*) AS games,
       count(*) FILTER (WHERE (home_pregame_elo > away_pregame_elo) = (home_points > away_points)) AS favourite_wins,
       avg(CASE WHEN (home_pregame_elo > away_pregame_elo) = (home_points > away_points) THEN 1 ELSE 0 END) AS accuracy,
       avg(abs(home_pregame_elo - away_pregame_elo)) AS mean_gap
FROM played
WHERE home_pregame_elo IS NOT NULL AND away_pregame_elo IS NOT NULL
  AND home_pregame_elo <> away_pregame_elo AND home_points <> away_points
GROUP BY season
"""

_PARSE = "CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({x}) AS DOUBLE) END"

FLAT_LINES_CTE = f"""
recs AS (SELECT game_id, season, week, season_type, home_team, away_team, unnest(lines) AS r
         FROM betting_lines),
flat AS (
  SELECT game_id, season, week, season_type, home_team, away_team, r.provider AS provider,
         {_PARSE.format(x="r.spread")} AS spread,
         {_PARSE.format(x="r.spread_open")} AS spread_open,
         {_PARSE.format(x="r.over_under")} AS over_under,
         {_PARSE.format(x="r.over_under_open")} AS over_under_open,
         r.home_moneyline AS home_moneyline, r.away_moneyline AS away_moneyline,
         r.spread AS raw_spread, r.spread_open AS raw_spread_open,
         r.over_under AS raw_over_under, r.over_under_open AS raw_over_under_open
  FROM recs
)"""

FLATTEN_BETTING_LINES_SQL = f"""
WITH {FLAT_LINES_CTE}
SELECT game_id, season, week, season_type, home_team, away_team, provider, spread, spread_open,
       over_under, over_under_open, home_moneyline, away_moneyline,
       NOT (coalesce(trim(raw_spread) <> '' AND spread IS NULL, FALSE)
            OR coalesce(trim(raw_spread_open) <> '' AND spread_open IS NULL, FALSE)
            OR coalesce(trim(raw_over_under) <> '' AND over_under IS NULL, FALSE)
            OR coalesce(trim(raw_over_under_open) <> '' AND over_under_open IS NULL, FALSE)) AS parsed_ok
FROM flat
"""

AGAINST_THE_SPREAD_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{FLAT_LINES_CTE},
line AS (
  SELECT game_id, coalesce(avg(spread) FILTER (WHERE provider = 'consensus'), avg(spread)) AS spread
  FROM flat GROUP BY game_id
)
SELECT g.game_id, g.season, g.week, g.home_team, g.away_team,
       (g.home_points - g.away_points)::BIGINT AS home_margin, l.spread,
       g.home_points - g.away_points + l.spread AS ats_margin,
       CASE WHEN g.home_points - g.away_points + l.spread > 0 THEN 'home'
            WHEN g.home_points - g.away_points + l.spread < 0 THEN 'away' ELSE 'push' END AS result
FROM played g JOIN line l ON l.game_id = g.game_id
WHERE l.spread IS NOT NULL
"""

TEAM_ATS_RECORDS_SQL = f"""
WITH ats AS ({AGAINST_THE_SPREAD_SQL}),
s AS (
  SELECT season, home_team AS team, result = 'home' AS cover, result = 'away' AS miss, result FROM ats
  UNION ALL
  SELECT season, away_team AS team, result = 'away' AS cover, result = 'home' AS miss, result FROM ats
)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE cover) AS covers,
       count(*) FILTER (WHERE miss) AS non_covers, count(*) FILTER (WHERE result = 'push') AS pushes,
       CASE WHEN count(*) FILTER (WHERE cover OR miss) > 0
            THEN count(*) FILTER (WHERE cover) / count(*) FILTER (WHERE cover OR miss) END AS cover_rate
FROM s GROUP BY season, team
"""

OVER_UNDER_RESULTS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{FLAT_LINES_CTE},
total AS (
  SELECT game_id, coalesce(avg(over_under) FILTER (WHERE provider = 'consensus'), avg(over_under)) AS over_under
  FROM flat GROUP BY game_id
)
SELECT g.game_id, g.season, (g.home_points + g.away_points)::BIGINT AS total_points, t.over_under,
       CASE WHEN g.home_points + g.away_points > t.over_under THEN 'over'
            WHEN g.home_points + g.away_points < t.over_under THEN 'under' ELSE 'push' END AS result
FROM played g JOIN total t ON t.game_id = g.game_id
WHERE t.over_under IS NOT NULL
"""

CONSENSUS_SPREADS_SQL = f"""
WITH {FLAT_LINES_CTE}
SELECT game_id, count(DISTINCT provider) AS providers, count(*) AS records,
       avg(spread) AS mean_spread, min(spread) AS min_spread, max(spread) AS max_spread,
       max(spread) - min(spread) AS spread_range
FROM flat WHERE spread IS NOT NULL GROUP BY game_id
"""

LARGEST_LINE_MOVES_SQL = f"""
WITH {FLAT_LINES_CTE},
moves AS (SELECT game_id, season, provider, abs(spread - spread_open) AS move
          FROM flat WHERE spread IS NOT NULL AND spread_open IS NOT NULL),
best AS (SELECT game_id, max(move) AS move FROM moves GROUP BY game_id)
SELECT b.game_id, (SELECT min(season) FROM moves m WHERE m.game_id = b.game_id) AS season, b.move,
       (SELECT min(provider) FROM moves m WHERE m.game_id = b.game_id AND m.move = b.move) AS provider
FROM best b ORDER BY b.move DESC, b.game_id LIMIT 20
"""

CLOSE_GAME_RECORDS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{_SIDES_CTE}
SELECT season, team,
       count(*) FILTER (WHERE abs(pf - pa) <= 8) AS close_games,
       count(*) FILTER (WHERE abs(pf - pa) <= 8 AND pf > pa) AS close_wins,
       count(*) FILTER (WHERE abs(pf - pa) <= 8 AND pf < pa) AS close_losses,
       CASE WHEN count(*) FILTER (WHERE abs(pf - pa) <= 8) > 0
            THEN count(*) FILTER (WHERE abs(pf - pa) <= 8 AND pf > pa)
                 / count(*) FILTER (WHERE abs(pf - pa) <= 8) END AS close_win_rate,
       count(*) FILTER (WHERE abs(pf - pa) > 8) AS other_games,
       count(*) FILTER (WHERE abs(pf - pa) > 8 AND pf > pa) AS other_wins,
       CASE WHEN count(*) FILTER (WHERE abs(pf - pa) > 8) > 0
            THEN count(*) FILTER (WHERE abs(pf - pa) > 8 AND pf > pa)
                 / count(*) FILTER (WHERE abs(pf - pa) > 8) END AS other_win_rate
FROM sides GROUP BY season, team
"""

FAVORITE_WIN_RATES_SQL = f"""
WITH ats AS ({AGAINST_THE_SPREAD_SQL}),
f AS (
  SELECT season, abs(spread) AS size,
         CASE WHEN abs(spread) <= 3 THEN '0-3' WHEN abs(spread) <= 7 THEN '3-7'
              WHEN abs(spread) <= 14 THEN '7-14' ELSE '14+' END AS spread_band,
         CASE WHEN spread < 0 THEN home_margin > 0 ELSE home_margin < 0 END AS won,
         result = CASE WHEN spread < 0 THEN 'home' ELSE 'away' END AS covered,
         result <> 'push' AS decided
  FROM ats WHERE spread <> 0
)
SELECT season, spread_band, count(*) AS games, count(*) FILTER (WHERE won) AS favorite_wins,
       count(*) FILTER (WHERE won) / count(*) AS favorite_win_rate,
       count(*) FILTER (WHERE covered) AS favorite_covers,
       CASE WHEN count(*) FILTER (WHERE decided) > 0
            THEN count(*) FILTER (WHERE covered) / count(*) FILTER (WHERE decided) END AS cover_rate,
       avg(size) AS mean_spread
FROM f GROUP BY season, spread_band
"""

PYTHAGOREAN_EXPECTATION_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},{_SIDES_CTE},
t AS (
  SELECT season, team, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
         count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties,
         sum(pf)::BIGINT AS points_for, sum(pa)::BIGINT AS points_against
  FROM sides GROUP BY season, team
),
x AS (
  SELECT *, (wins + 0.5 * ties) / games AS win_share,
         CASE WHEN pow(points_for, 2.37) + pow(points_against, 2.37) > 0
              THEN pow(points_for, 2.37) / (pow(points_for, 2.37) + pow(points_against, 2.37))
         END AS expected_win_share
  FROM t
)
SELECT season, team, games, wins, losses, ties, points_for, points_against, win_share,
       expected_win_share, expected_win_share * games AS expected_wins,
       win_share - expected_win_share AS luck
FROM x
"""

COMEBACK_WINS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},
w AS (
  SELECT game_id, adjust_for_spread, count(*) AS plays, min(home_win_prob) AS low,
         max(home_win_prob) AS high
  FROM win_probability WHERE home_win_prob IS NOT NULL GROUP BY game_id, adjust_for_spread
)
SELECT w.game_id, w.adjust_for_spread, g.season, g.week,
       CASE WHEN g.home_points > g.away_points THEN g.home_team ELSE g.away_team END AS winner,
       CASE WHEN g.home_points > g.away_points THEN g.away_team ELSE g.home_team END AS loser,
       abs(g.home_points - g.away_points) AS margin, w.plays,
       CASE WHEN g.home_points > g.away_points THEN w.low ELSE 1 - w.high END
         AS winner_lowest_win_prob
FROM w JOIN played g ON g.game_id = w.game_id
WHERE g.home_points <> g.away_points
"""

HOME_ROAD_SPLITS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},
v AS (
  SELECT season, home_team AS team, home_points - away_points AS m,
         CASE WHEN coalesce(neutral_site, FALSE) THEN 'neutral' ELSE 'home' END AS venue FROM played
  UNION ALL
  SELECT season, away_team AS team, away_points - home_points AS m,
         CASE WHEN coalesce(neutral_site, FALSE) THEN 'neutral' ELSE 'road' END AS venue FROM played
)
SELECT season, team,
       count(*) FILTER (WHERE venue = 'home') AS home_games,
       count(*) FILTER (WHERE venue = 'home' AND m > 0) AS home_wins,
       avg(m) FILTER (WHERE venue = 'home') AS home_margin,
       count(*) FILTER (WHERE venue = 'road') AS road_games,
       count(*) FILTER (WHERE venue = 'road' AND m > 0) AS road_wins,
       avg(m) FILTER (WHERE venue = 'road') AS road_margin,
       count(*) FILTER (WHERE venue = 'neutral') AS neutral_games,
       count(*) FILTER (WHERE venue = 'neutral' AND m > 0) AS neutral_wins,
       avg(m) FILTER (WHERE venue = 'neutral') AS neutral_margin
FROM v GROUP BY season, team
"""
