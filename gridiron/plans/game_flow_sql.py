"""Reference SQL (DuckDB dialect) for the jobs on how games unfold."""

from gridiron.plans.landing_sql import CURRENT_PLAYS_SQL

PLAY_STOPPAGES_SQL = f"""
WITH timed AS (
  SELECT game_id, wallclock, lead(wallclock) OVER (PARTITION BY game_id ORDER BY wallclock) AS next_at,
         count(*) OVER (PARTITION BY game_id ORDER BY wallclock RANGE UNBOUNDED PRECEDING) AS plays_before
  FROM ({CURRENT_PLAYS_SQL}) WHERE wallclock IS NOT NULL)
SELECT game_id, wallclock AS stopped_at, next_at AS resumed_at,
       (epoch_us(next_at) - epoch_us(wallclock)) / 1000000 AS length_seconds, plays_before
FROM timed WHERE epoch_us(next_at) - epoch_us(wallclock) > 90000000
"""

LEAD_SURVIVAL_SQL = f"""
WITH timed AS (
  SELECT game_id, 900 * period - 60 * clock.minutes - clock.seconds AS moment, drive_number, play_number, play_id,
         offense_score - defense_score AS ahead, CASE WHEN ahead > 0 THEN offense WHEN ahead < 0 THEN defense END AS leader
  FROM ({CURRENT_PLAYS_SQL}) WHERE period BETWEEN 1 AND 4 AND ahead IS NOT NULL AND moment IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER game AS number, lag(leader) OVER game AS before,
         max(moment) OVER (PARTITION BY game_id) AS last_at
  FROM timed WINDOW game AS (PARTITION BY game_id ORDER BY moment, drive_number, play_number, play_id)),
taken AS (
  SELECT *, (SELECT min(struct_pack(number := n.number, moment := n.moment)) FROM numbered n
             WHERE n.game_id = t.game_id AND n.number > t.number AND n.leader IS DISTINCT FROM t.leader) AS ended
  FROM numbered t WHERE leader IS NOT NULL AND leader IS DISTINCT FROM before),
lasted AS (
  SELECT abs(ahead) AS size, coalesce(ended.moment, last_at) - moment AS lasted_seconds, ended IS NOT NULL AS lost FROM taken),
counted AS (
  SELECT size, lasted_seconds, count(*) AS n, count(*) FILTER (WHERE lost) AS lost FROM lasted GROUP BY ALL),
risks AS (
  SELECT *, sum(n) OVER (PARTITION BY size ORDER BY lasted_seconds DESC)::BIGINT AS at_risk FROM counted)
SELECT size, lasted_seconds, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY size ORDER BY lasted_seconds) AS survival
FROM risks WHERE lost > 0
"""
