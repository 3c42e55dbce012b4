"""Reference SQL (DuckDB dialect) for the player and win-probability jobs."""

from gridiron.plans.games_sql import CURRENT_PLAYED_GAMES_CTE

_WHOLE = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"
_DEC = "CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({x}) AS DOUBLE) END"

PLAYER_SEASON_PLAY_TOTALS_SQL = """
SELECT season, athlete_id, stat_type, min(athlete_name) AS athlete_name, count(*) AS plays,
       sum(stat)::BIGINT AS yards, count(DISTINCT game_id) AS games
FROM (SELECT DISTINCT * FROM player_play_stats) WHERE athlete_id IS NOT NULL
GROUP BY season, athlete_id, stat_type
"""

PLAYER_EXPLOSIVE_PLAYS_SQL = """
WITH s AS (
  SELECT * FROM (SELECT DISTINCT * FROM player_play_stats)
  WHERE athlete_id IS NOT NULL AND stat IS NOT NULL AND stat_type IN ('Rush', 'Reception')
),
t AS (
  SELECT season, athlete_id, min(athlete_name) AS athlete_name, min(team) AS team,
         count(*) FILTER (WHERE stat_type = 'Rush') AS rushes,
         count(*) FILTER (WHERE stat_type = 'Rush' AND stat >= 10) AS explosive_rushes,
         count(*) FILTER (WHERE stat_type = 'Reception') AS receptions,
         count(*) FILTER (WHERE stat_type = 'Reception' AND stat >= 20) AS explosive_receptions
  FROM s GROUP BY season, athlete_id
)
SELECT season, athlete_id, athlete_name, team, rushes, explosive_rushes,
       CASE WHEN rushes > 0 THEN explosive_rushes / rushes END AS explosive_rush_rate,
       receptions, explosive_receptions,
       CASE WHEN receptions > 0 THEN explosive_receptions / receptions END AS explosive_reception_rate
FROM t
"""

PARSE_PLAYER_GAME_STATS_SQL = f"""
WITH t AS (
  SELECT *, regexp_full_match(trim(stat), '([+-]?[0-9]+)/([+-]?[0-9]+)') AS slash FROM player_game_stats
)
SELECT game_id, team_id, athlete_id, athlete_name, category, stat_type,
       CASE WHEN slash THEN TRY_CAST(split_part(trim(stat), '/', 1) AS DOUBLE)
            ELSE {_DEC.format(x="stat")} END AS value,
       CASE WHEN slash THEN TRY_CAST(split_part(trim(stat), '/', 1) AS BIGINT) END AS made,
       CASE WHEN slash THEN TRY_CAST(split_part(trim(stat), '/', 2) AS BIGINT) END AS attempted
FROM t
"""

PLAYER_SEASON_BOX_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM player_game_stats),
v AS (SELECT *, {_WHOLE.format(x="stat")} AS n FROM l WHERE athlete_id IS NOT NULL),
g AS (SELECT season, athlete_id, count(DISTINCT game_id) AS games FROM v GROUP BY 1, 2),
s AS (
  SELECT season, athlete_id,
         coalesce(sum(n) FILTER (WHERE category = 'passing' AND stat_type = 'YDS'), 0)::BIGINT AS passing_yards,
         coalesce(sum(n) FILTER (WHERE category = 'rushing' AND stat_type = 'YDS'), 0)::BIGINT AS rushing_yards,
         coalesce(sum(n) FILTER (WHERE category = 'receiving' AND stat_type = 'YDS'), 0)::BIGINT AS receiving_yards,
         coalesce(sum(n) FILTER (WHERE stat_type = 'TD' AND category IN ('passing', 'rushing', 'receiving')),
                  0)::BIGINT AS touchdowns
  FROM v
  GROUP BY season, athlete_id
)
SELECT s.season, s.athlete_id, passing_yards, rushing_yards, receiving_yards, touchdowns, g.games
FROM s JOIN g USING (season, athlete_id)
"""

RUSHING_YARDS_RECONCILIATION_SQL = f"""
WITH b AS (
  SELECT game_id, athlete_id, sum({_WHOLE.format(x="stat")})::BIGINT AS box_yards
  FROM (SELECT DISTINCT * FROM player_game_stats)
  WHERE athlete_id IS NOT NULL AND category = 'rushing' AND stat_type = 'YDS'
    AND regexp_full_match(trim(stat), '[+-]?[0-9]+')
  GROUP BY game_id, athlete_id
),
p AS (
  SELECT game_id, athlete_id, sum(stat)::BIGINT AS play_yards
  FROM (SELECT DISTINCT * FROM player_play_stats)
  WHERE athlete_id IS NOT NULL AND stat_type = 'Rush'
  GROUP BY game_id, athlete_id
)
SELECT coalesce(b.game_id, p.game_id) AS game_id, coalesce(b.athlete_id, p.athlete_id) AS athlete_id,
       box_yards, play_yards, box_yards - play_yards AS difference
FROM b FULL OUTER JOIN p ON b.game_id = p.game_id AND b.athlete_id = p.athlete_id
"""

USAGE_LEADERS_SQL = """
WITH u AS (SELECT DISTINCT * FROM player_usage
           WHERE NOT exclude_garbage_time AND usage.overall IS NOT NULL),
r AS (SELECT season, team, row_number() OVER (PARTITION BY season, team
                                               ORDER BY usage.overall DESC, player_id) AS usage_rank,
             player_id, name, position, usage.overall AS overall FROM u)
SELECT season, team, usage_rank::INTEGER AS usage_rank, player_id, name, position, overall
FROM r WHERE usage_rank <= 5
"""

USAGE_GARBAGE_TIME_DELTA_SQL = """
WITH u AS (SELECT DISTINCT * FROM player_usage),
a AS (SELECT * FROM u WHERE NOT exclude_garbage_time),
c AS (SELECT * FROM u WHERE exclude_garbage_time)
SELECT a.season, a.player_id, a.team, a.position, a.usage.overall AS overall_all,
       c.usage.overall AS overall_competitive, c.usage.overall - a.usage.overall AS delta
FROM a JOIN c ON a.season = c.season AND a.player_id = c.player_id
WHERE a.usage.overall IS NOT NULL AND c.usage.overall IS NOT NULL
"""

WIN_PROBABILITY_ADDED_SQL = """
WITH n AS (
  SELECT *, lead(home_win_prob) OVER (PARTITION BY game_id, adjust_for_spread ORDER BY play_number) AS next_prob
  FROM win_probability
)
SELECT game_id, adjust_for_spread, play_id, play_number, home_ball, home_win_prob,
       next_prob - home_win_prob AS home_wpa,
       CASE WHEN home_ball THEN next_prob - home_win_prob ELSE home_win_prob - next_prob END AS offense_wpa
FROM n
"""

TOP_SWING_PLAYS_SQL = """
WITH n AS (
  SELECT game_id, play_id, play_number,
         abs(lead(home_win_prob) OVER (PARTITION BY game_id ORDER BY play_number) - home_win_prob) AS swing
  FROM win_probability WHERE NOT adjust_for_spread
),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY swing DESC, play_number) AS swing_rank
      FROM n WHERE swing IS NOT NULL)
SELECT game_id, swing_rank::INTEGER AS swing_rank, play_id, play_number, swing FROM r WHERE swing_rank <= 3
"""

WIN_PROBABILITY_VOLATILITY_SQL = """
WITH s AS (
  SELECT game_id, adjust_for_spread, home_win_prob AS p,
         lag(home_win_prob) OVER (PARTITION BY game_id, adjust_for_spread ORDER BY play_number) AS q
  FROM win_probability WHERE home_win_prob IS NOT NULL
)
SELECT game_id, adjust_for_spread, count(*) AS plays, coalesce(sum(abs(p - q)), 0) AS total_movement,
       min(p) AS min_prob, max(p) AS max_prob,
       count(*) FILTER (WHERE (p > 0.5 AND q < 0.5) OR (p < 0.5 AND q > 0.5)) AS crossings
FROM s GROUP BY game_id, adjust_for_spread
"""

WIN_PROBABILITY_CALIBRATION_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},
d AS (SELECT game_id, CASE WHEN home_points > away_points THEN 1 ELSE 0 END AS home_won
      FROM played WHERE home_points <> away_points),
r AS (SELECT w.adjust_for_spread, least(floor(w.home_win_prob * 10) / 10, 0.9) AS band,
             w.home_win_prob, d.home_won
      FROM win_probability w JOIN d ON d.game_id = w.game_id WHERE w.home_win_prob IS NOT NULL)
SELECT adjust_for_spread, band, count(*) AS plays, avg(home_win_prob) AS mean_prob,
       avg(home_won) AS home_win_share
FROM r GROUP BY adjust_for_spread, band
"""

PLAYER_USAGE_VS_BOX_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM player_game_stats),
v AS (SELECT *, {_WHOLE.format(x="stat")} AS n FROM l
      WHERE athlete_id IS NOT NULL
        AND ((category = 'rushing' AND stat_type = 'CAR') OR (category = 'receiving' AND stat_type = 'REC'))),
p AS (
  SELECT season, team, athlete_id AS player_id,
         coalesce(sum(n) FILTER (WHERE category = 'rushing'), 0)::BIGINT AS carries,
         coalesce(sum(n) FILTER (WHERE category = 'receiving'), 0)::BIGINT AS receptions,
         count(DISTINCT game_id) AS games
  FROM v GROUP BY season, team, athlete_id
),
t AS (SELECT season, team, sum(carries + receptions) AS team_touches FROM p GROUP BY season, team),
u AS (
  SELECT season, player_id, max(name) AS name, max(position) AS position,
         max(usage.overall) AS overall_usage, max(usage.rush) AS rush_usage, max(usage.pass) AS pass_usage
  FROM (SELECT DISTINCT * FROM player_usage) WHERE NOT exclude_garbage_time
  GROUP BY season, player_id
)
SELECT p.season, p.team, p.player_id, u.name, u.position, u.overall_usage, u.rush_usage, u.pass_usage,
       p.carries, p.receptions, p.carries + p.receptions AS touches, t.team_touches::BIGINT AS team_touches,
       CASE WHEN t.team_touches <> 0 THEN (p.carries + p.receptions)::DOUBLE / t.team_touches END AS touch_share,
       p.games
FROM p JOIN t USING (season, team) JOIN u USING (season, player_id)
"""

RETURNING_PRODUCTION_SQL = """
WITH u AS (SELECT DISTINCT season, team, player_id, usage FROM player_usage WHERE NOT exclude_garbage_time),
b AS (SELECT p.season + 1 AS season, p.team, p.player_id, p.usage, n.player_id IS NOT NULL AS back
      FROM u p LEFT JOIN u n ON n.season = p.season + 1 AND n.team = p.team AND n.player_id = p.player_id)
SELECT season, team, count(*) AS players_before, count(*) FILTER (WHERE back) AS players_back,
       coalesce(sum(usage.overall) FILTER (WHERE back), 0) / nullif(sum(usage.overall), 0) AS returning_usage,
       coalesce(sum(usage.pass) FILTER (WHERE back), 0) / nullif(sum(usage.pass), 0) AS returning_pass,
       coalesce(sum(usage.rush) FILTER (WHERE back), 0) / nullif(sum(usage.rush), 0) AS returning_rush
FROM b SEMI JOIN u USING (season, team)
GROUP BY season, team
"""
