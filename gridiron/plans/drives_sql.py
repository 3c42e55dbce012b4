"""Reference SQL (DuckDB dialect) for the situational offense jobs."""

from gridiron.plans.landing_sql import CURRENT_PLAYS_SQL

THIRD_DOWN_CONVERSIONS_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL})
SELECT season, offense AS team, count(*) AS attempts,
       count(*) FILTER (WHERE yards_gained >= distance OR play_type LIKE '%Touchdown') AS conversions,
       count(*) FILTER (WHERE yards_gained >= distance OR play_type LIKE '%Touchdown') / count(*) AS conversion_rate
FROM p
WHERE down = 3 AND distance IS NOT NULL AND yards_gained IS NOT NULL
  AND play_type IN ('Rush', 'Pass Reception', 'Pass Incompletion', 'Sack', 'Passing Touchdown',
                    'Rushing Touchdown')
GROUP BY season, offense
"""

RED_ZONE_SCORING_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL}),
first_play AS (
  SELECT drive_id, offense, season FROM (
    SELECT drive_id, offense, season,
           row_number() OVER (PARTITION BY drive_id ORDER BY play_number, offense) AS rk FROM p)
  WHERE rk = 1
),
d AS (
  SELECT drive_id, bool_or(yards_to_goal <= 20) AS red_zone,
         bool_or(play_type IN ('Passing Touchdown', 'Rushing Touchdown')) AS touchdown
  FROM p GROUP BY drive_id
)
SELECT f.season, f.offense AS team, count(*) AS red_zone_drives,
       count(*) FILTER (WHERE d.touchdown) AS touchdown_drives,
       count(*) FILTER (WHERE d.touchdown) / count(*) AS td_rate
FROM d JOIN first_play f USING (drive_id)
WHERE d.red_zone
GROUP BY f.season, f.offense
"""

EXPECTED_POINTS_BEFORE_PLAY_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL})
SELECT p.play_id, p.game_id, p.offense, p.down, p.distance, p.yards_to_goal,
       e.predicted_points AS expected_points
FROM p LEFT JOIN predicted_points e
  ON e.down = p.down AND e.distance = p.distance AND e.yard_line = p.yards_to_goal
 AND e.distance BETWEEN 1 AND 99
"""

# Snaps from scrimmage, and those of them on which the offense keeps its gain.
SNAPS_SQL = """play_type IN ('Rush', 'Sack', 'Pass Reception', 'Pass Incompletion', 'Fumble Recovery (Opponent)',
  'Passing Touchdown', 'Rushing Touchdown', 'Pass Interception Return', 'Fumble Recovery (Own)',
  'Interception Return Touchdown', 'Fumble Return Touchdown', 'Safety', 'Pass', 'Pass Interception')"""
GAINS_SQL = """play_type IN ('Rush', 'Sack', 'Pass Reception', 'Pass Incompletion', 'Passing Touchdown',
  'Rushing Touchdown', 'Fumble Recovery (Own)', 'Safety', 'Pass')"""

DRIVE_SUMMARIES_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL}),
firsts AS (
  SELECT drive_id, offense, CASE WHEN snap THEN yards_to_goal END AS yards_to_goal FROM (
    SELECT drive_id, offense, yards_to_goal, coalesce({SNAPS_SQL}, false) AS snap,
           row_number() OVER (PARTITION BY drive_id
                              ORDER BY snap DESC, play_number, offense, yards_to_goal) AS rk
    FROM p)
  WHERE rk = 1
),
d AS (
  SELECT drive_id, min(game_id) AS game_id, min(season) AS season, count(*) FILTER (WHERE {SNAPS_SQL}) AS plays,
         coalesce(sum(yards_gained) FILTER (WHERE {GAINS_SQL}), 0) AS yards,
         bool_or(play_type IN ('Passing Touchdown', 'Rushing Touchdown')) AS td,
         bool_or(play_type = 'Field Goal Good') AS fg,
         bool_or(play_type IN ('Pass Interception', 'Pass Interception Return', 'Interception Return Touchdown',
                               'Fumble Recovery (Opponent)', 'Fumble Return Touchdown')) AS turnover,
         bool_or(play_type = 'Field Goal Missed') AS missed,
         bool_or(play_type IN ('Punt', 'Blocked Punt')) AS punt,
         bool_or(play_type = 'Safety') AS safety
  FROM p GROUP BY drive_id
)
SELECT d.drive_id, d.game_id, d.season, f.offense, d.plays, d.yards::BIGINT AS yards,
       f.yards_to_goal AS start_yards_to_goal,
       CASE WHEN td THEN 'touchdown' WHEN fg THEN 'field goal' WHEN turnover THEN 'turnover'
            WHEN missed THEN 'missed field goal' WHEN punt THEN 'punt' WHEN safety THEN 'safety'
            ELSE 'other' END AS result
FROM d JOIN firsts f USING (drive_id)
"""

DRIVE_EFFICIENCY_BY_START_SQL = f"""
WITH d AS ({DRIVE_SUMMARIES_SQL})
SELECT season, offense AS team, (floor((start_yards_to_goal - 1) / 20) * 20 + 1)::BIGINT AS start_band,
       count(*) AS drives,
       avg(CASE result WHEN 'touchdown' THEN 7 WHEN 'field goal' THEN 3 ELSE 0 END) AS points_per_drive,
       avg(CASE WHEN result = 'touchdown' THEN 1 ELSE 0 END) AS touchdown_rate,
       avg(CASE WHEN result IN ('touchdown', 'field goal') THEN 1 ELSE 0 END) AS score_rate
FROM d WHERE start_yards_to_goal IS NOT NULL
GROUP BY 1, 2, 3
"""
