"""Reference SQL (DuckDB dialect) for the team season statistics."""

from gridiron.plans.drives_sql import DRIVE_SUMMARIES_SQL, SNAPS_SQL
from gridiron.plans.landing_sql import CURRENT_PLAYS_SQL

TURNOVER_MARGIN_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL}),
lost AS (
  SELECT season, offense AS team, game_id,
         count(*) FILTER (WHERE play_type IN ('Pass Interception Return',
           'Interception Return Touchdown', 'Pass Interception')) AS ints,
         count(*) FILTER (WHERE play_type IN ('Fumble Recovery (Opponent)',
           'Fumble Return Touchdown')) AS fumbles
  FROM p GROUP BY ALL
),
taken AS (
  SELECT season, defense AS team, game_id,
         count(*) FILTER (WHERE play_type IN ('Pass Interception Return',
           'Interception Return Touchdown', 'Pass Interception', 'Fumble Recovery (Opponent)',
           'Fumble Return Touchdown')) AS takeaways
  FROM p GROUP BY ALL
),
g AS (
  SELECT season, team, game_id, coalesce(l.ints, 0) AS ints, coalesce(l.fumbles, 0) AS fumbles,
         coalesce(t.takeaways, 0) AS takeaways
  FROM lost l FULL OUTER JOIN taken t USING (season, team, game_id)
)
SELECT season, team, count(*) AS games, sum(ints)::BIGINT AS interceptions_thrown,
       sum(fumbles)::BIGINT AS fumbles_lost, (sum(ints) + sum(fumbles))::BIGINT AS giveaways,
       sum(takeaways)::BIGINT AS takeaways,
       (sum(takeaways) - sum(ints) - sum(fumbles))::BIGINT AS margin,
       (sum(takeaways) - sum(ints) - sum(fumbles)) / count(*) AS margin_per_game
FROM g GROUP BY season, team
"""

EXPLOSIVE_PLAY_RATES_SQL = f"""
WITH p AS (
  SELECT season, offense, defense, play_type IN ('Rush', 'Rushing Touchdown') AS rush,
         CASE WHEN play_type NOT IN ('Pass Interception Return', 'Interception Return Touchdown',
                                     'Pass Interception') THEN yards_gained END AS yards_gained
  FROM ({CURRENT_PLAYS_SQL})
  WHERE yards_gained IS NOT NULL
    AND play_type IN ('Rush', 'Rushing Touchdown', 'Pass Reception', 'Pass Incompletion',
                      'Passing Touchdown', 'Pass', 'Sack', 'Pass Interception Return',
                      'Interception Return Touchdown', 'Pass Interception')
),
s AS (
  SELECT season, offense AS team, 'offense' AS side, rush, yards_gained FROM p
  UNION ALL
  SELECT season, defense AS team, 'defense' AS side, rush, yards_gained FROM p
),
t AS (
  SELECT season, team, side,
         count(*) FILTER (WHERE rush) AS rushes,
         count(*) FILTER (WHERE rush AND yards_gained >= 10) AS explosive_rushes,
         count(*) FILTER (WHERE NOT rush) AS dropbacks,
         count(*) FILTER (WHERE NOT rush AND yards_gained >= 20) AS explosive_passes
  FROM s GROUP BY ALL
)
SELECT season, team, side, rushes, explosive_rushes,
       CASE WHEN rushes > 0 THEN explosive_rushes / rushes END AS explosive_rush_rate,
       dropbacks, explosive_passes,
       CASE WHEN dropbacks > 0 THEN explosive_passes / dropbacks END AS explosive_pass_rate,
       (explosive_rushes + explosive_passes) / (rushes + dropbacks) AS explosive_rate
FROM t
"""

SCORING_OPPORTUNITIES_SQL = f"""
WITH closest AS (
  SELECT drive_id, min(yards_to_goal) AS closest FROM ({CURRENT_PLAYS_SQL}) GROUP BY drive_id
),
d AS (
  SELECT s.*, c.closest FROM ({DRIVE_SUMMARIES_SQL}) s JOIN closest c USING (drive_id)
)
SELECT season, offense AS team, count(*) AS drives,
       count(*) FILTER (WHERE closest <= 40) AS opportunities,
       coalesce(sum(CASE WHEN closest <= 40 THEN
                  CASE result WHEN 'touchdown' THEN 7 WHEN 'field goal' THEN 3 ELSE 0 END END),
                0)::BIGINT AS opportunity_points,
       CASE WHEN count(*) FILTER (WHERE closest <= 40) > 0 THEN
         sum(CASE WHEN closest <= 40 THEN
               CASE result WHEN 'touchdown' THEN 7 WHEN 'field goal' THEN 3 ELSE 0 END END)
         / count(*) FILTER (WHERE closest <= 40) END AS points_per_opportunity
FROM d GROUP BY season, offense
"""

FIELD_POSITION_MARGIN_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL}),
firsts AS (
  SELECT drive_id, season, offense, defense, yards_to_goal FROM (
    SELECT drive_id, season, offense, defense, yards_to_goal,
           row_number() OVER (PARTITION BY drive_id
                              ORDER BY play_number, offense, yards_to_goal, defense) AS rk
    FROM p WHERE {SNAPS_SQL})
  WHERE rk = 1
),
d AS (
  SELECT f.drive_id, s.season, f.offense, f.defense, f.yards_to_goal AS start
  FROM firsts f JOIN (SELECT drive_id, min(season) AS season FROM p GROUP BY drive_id) s
    USING (drive_id)
  WHERE f.yards_to_goal IS NOT NULL
),
o AS (SELECT season, offense AS team, count(*) AS drives, avg(start) AS start FROM d GROUP BY ALL),
x AS (SELECT season, defense AS team, count(*) AS opponent_drives, avg(start) AS opponent_start
      FROM d GROUP BY ALL)
SELECT season, team, coalesce(o.drives, 0) AS drives, o.start,
       coalesce(x.opponent_drives, 0) AS opponent_drives, x.opponent_start,
       x.opponent_start - o.start AS margin
FROM o FULL OUTER JOIN x USING (season, team)
"""

DEFENSIVE_HAVOC_SQL = f"""
WITH p AS ({CURRENT_PLAYS_SQL})
SELECT season, defense AS team, count(*) AS plays,
       count(*) FILTER (WHERE play_type = 'Sack') AS sacks,
       count(*) FILTER (WHERE play_type IN ('Pass Interception Return',
         'Interception Return Touchdown', 'Pass Interception')) AS interceptions,
       count(*) FILTER (WHERE play_type IN ('Fumble Recovery (Opponent)', 'Fumble Return Touchdown',
         'Fumble Recovery (Own)')) AS forced_fumbles,
       count(*) FILTER (WHERE play_type IN ('Rush', 'Rushing Touchdown') AND yards_gained < 0)
         AS run_stops_for_loss,
       count(*) FILTER (WHERE play_type IN ('Sack', 'Pass Interception Return',
         'Interception Return Touchdown', 'Pass Interception', 'Fumble Recovery (Opponent)',
         'Fumble Return Touchdown', 'Fumble Recovery (Own)')
         OR (play_type IN ('Rush', 'Rushing Touchdown') AND yards_gained < 0)) AS havoc_plays,
       count(*) FILTER (WHERE play_type IN ('Sack', 'Pass Interception Return',
         'Interception Return Touchdown', 'Pass Interception', 'Fumble Recovery (Opponent)',
         'Fumble Return Touchdown', 'Fumble Recovery (Own)')
         OR (play_type IN ('Rush', 'Rushing Touchdown') AND yards_gained < 0)) / count(*) AS havoc_rate
FROM p
WHERE play_type IN ('Rush', 'Sack', 'Pass Reception', 'Pass Incompletion',
                    'Fumble Recovery (Opponent)', 'Passing Touchdown', 'Rushing Touchdown',
                    'Pass Interception Return', 'Fumble Recovery (Own)',
                    'Interception Return Touchdown', 'Fumble Return Touchdown', 'Safety',
                    'Pass', 'Pass Interception')
GROUP BY season, defense
"""

FOURTH_DOWN_DECISIONS_SQL = f"""
WITH p AS (
  SELECT *,
         play_type IN ('Rush', 'Sack', 'Pass Reception', 'Pass Incompletion',
                       'Fumble Recovery (Opponent)', 'Passing Touchdown', 'Rushing Touchdown',
                       'Pass Interception Return', 'Fumble Recovery (Own)',
                       'Interception Return Touchdown', 'Fumble Return Touchdown', 'Safety',
                       'Pass', 'Pass Interception') AS go
  FROM ({CURRENT_PLAYS_SQL})
  WHERE down = 4
),
q AS (
  SELECT season, offense, go, distance,
         play_type IN ('Punt', 'Blocked Punt') AS punt,
         play_type IN ('Field Goal Good', 'Field Goal Missed') AS fg,
         go AND (play_type IN ('Passing Touchdown', 'Rushing Touchdown')
                 OR (play_type NOT IN ('Pass Interception Return', 'Interception Return Touchdown',
                                       'Pass Interception', 'Fumble Recovery (Opponent)',
                                       'Fumble Return Touchdown')
                     AND yards_gained >= distance)) AS converted
  FROM p
),
a AS (
  SELECT season, offense AS team, count(*) AS fourth_downs,
         count(*) FILTER (WHERE go) AS go_attempts, count(*) FILTER (WHERE punt) AS punts,
         count(*) FILTER (WHERE fg) AS field_goal_attempts,
         count(*) FILTER (WHERE converted) AS conversions,
         count(*) FILTER (WHERE distance <= 2) AS short_fourth_downs,
         count(*) FILTER (WHERE distance <= 2 AND go) AS short_go_attempts
  FROM q WHERE go OR punt OR fg
  GROUP BY season, offense
)
SELECT season, team, fourth_downs, go_attempts, punts, field_goal_attempts,
       go_attempts / fourth_downs AS go_rate, conversions,
       CASE WHEN go_attempts > 0 THEN conversions / go_attempts END AS conversion_rate,
       short_fourth_downs,
       CASE WHEN short_fourth_downs > 0 THEN short_go_attempts / short_fourth_downs END
         AS short_go_rate
FROM a
"""

OFFENSIVE_PACE_SQL = f"""
WITH g AS (
  SELECT season, offense AS team, game_id, count(*) AS snaps
  FROM ({CURRENT_PLAYS_SQL})
  WHERE play_type IN ('Rush', 'Sack', 'Pass Reception', 'Pass Incompletion',
                      'Fumble Recovery (Opponent)', 'Passing Touchdown', 'Rushing Touchdown',
                      'Pass Interception Return', 'Fumble Recovery (Own)',
                      'Interception Return Touchdown', 'Fumble Return Touchdown', 'Safety',
                      'Pass', 'Pass Interception')
  GROUP BY ALL
)
SELECT season, team, count(*) AS games, sum(snaps)::BIGINT AS snaps,
       sum(snaps) / count(*) AS snaps_per_game, max(snaps) AS most_snaps
FROM g GROUP BY season, team
"""
