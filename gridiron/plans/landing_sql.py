"""Reference SQL (DuckDB dialect) for the landing jobs at default parameters."""

from gridiron.plans.profiles_sql import team_profiles_sql

CURRENT_PLAYS_SQL = """
SELECT * EXCLUDE (landing_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY landed_at DESC) AS landing_rank
  FROM plays)
WHERE landing_rank = 1
"""

LAND_PLAYS_SQL = CURRENT_PLAYS_SQL

LAND_GAMES_SQL = """
SELECT * EXCLUDE (landing_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) AS landing_rank
  FROM games)
WHERE landing_rank = 1
"""

SEASON_TEAM_PROFILES_SQL = team_profiles_sql(
    source_ctes=f"""
current_plays AS (
  SELECT * FROM ({CURRENT_PLAYS_SQL})
  WHERE season = 2019 AND season_type = 'regular' AND week >= 1 AND week < 15
),""",
    source="current_plays", by_season=True)

REFRESH_SEASON_PROFILES_SQL = team_profiles_sql(
    source_ctes=f"current_plays AS ({CURRENT_PLAYS_SQL}),", source="current_plays",
    by_season=True)

QUARANTINE_INVALID_PLAYS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN play_id IS NULL OR game_id IS NULL OR offense IS NULL OR defense IS NULL
         OR period IS NULL OR play_type IS NULL THEN 'null key'
    WHEN period < 1 OR period > 6 THEN 'bad period'
    WHEN down IS NULL OR down < 0 OR down > 4 THEN 'bad down'
    WHEN yard_line IS NULL OR yard_line < 0 OR yard_line > 100 THEN 'bad yard line'
    WHEN distance IS NULL OR distance < 0 THEN 'bad distance'
    WHEN isnan(ppa) THEN 'nan ppa'
  END AS reason
  FROM plays)
WHERE reason IS NOT NULL
"""

LANDING_QUALITY_REPORT_SQL = """
WITH per_week AS (
  SELECT season, season_type, week, count(*) AS rows, count(DISTINCT play_id) AS plays,
         count(*) FILTER (WHERE wallclock IS NOT NULL
                          AND landed_at > wallclock + INTERVAL 7 DAY) AS late_rows,
         count(*) FILTER (WHERE wallclock IS NULL) AS null_wallclock
  FROM plays GROUP BY season, season_type, week
),
distinct_rows AS (SELECT DISTINCT * FROM plays),
versions AS (
  SELECT season, season_type, week, count(*) AS distinct_count,
         count(DISTINCT play_id) FILTER (WHERE n >= 2) AS resent_plays
  FROM (SELECT *, count(*) OVER (PARTITION BY season, season_type, week, play_id) AS n
        FROM distinct_rows)
  GROUP BY season, season_type, week
)
SELECT p.season, p.season_type, p.week, p.rows, p.plays,
       p.rows - v.distinct_count AS exact_repeats, v.resent_plays, p.late_rows, p.null_wallclock
FROM per_week p JOIN versions v USING (season, season_type, week)
"""

MISSING_GAME_DATASETS_SQL = """
WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) = 1),
m AS (
  SELECT game_id, 'betting_lines' AS name FROM g ANTI JOIN betting_lines USING (game_id)
  UNION ALL SELECT game_id, 'box_scores' FROM g ANTI JOIN box_scores USING (game_id)
  UNION ALL SELECT game_id, 'player_game_stats' FROM g ANTI JOIN player_game_stats USING (game_id)
  UNION ALL SELECT game_id, 'player_play_stats' FROM g ANTI JOIN player_play_stats USING (game_id)
  UNION ALL SELECT game_id, 'plays' FROM g ANTI JOIN plays USING (game_id)
  UNION ALL SELECT game_id, 'win_probability' FROM g ANTI JOIN win_probability USING (game_id)
)
SELECT game_id, any_value(season) AS season, any_value(season_type) AS season_type, any_value(week) AS week,
       list(name ORDER BY name) AS missing
FROM g JOIN m USING (game_id) WHERE completed GROUP BY game_id
"""

EXPORT_PLAYS_JSON_SQL = "SELECT * FROM plays"
