"""Reference SQL (DuckDB dialect) for the team efficiency jobs.

Written independently of the DataFrame code and in a deliberately different
shape - one aggregate and one join per metric - so that tests comparing the
two catch mistakes in either.  Each statement reads the landed tables as
views named after them.
"""

PLAY_COLUMNS = (
    "play_id", "game_id", "drive_id", "drive_number", "play_number", "season", "week",
    "season_type", "offense", "offense_conference", "defense", "defense_conference", "home",
    "away", "offense_score", "defense_score", "period", "clock", "offense_timeouts",
    "defense_timeouts", "yard_line", "yards_to_goal", "down", "distance", "yards_gained",
    "scoring", "play_type", "play_text", "ppa", "wallclock", "landed_at",
)

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in PLAY_COLUMNS)


def labelled_cte(source: str = "plays") -> str:
    """CTEs ending in "labelled": competitive scrimmage plays of ``source`` with labels."""
    return f"""
scrimmage AS (
  SELECT * FROM {source}
  WHERE play_type IN ('Rush', 'Sack', 'Pass Reception', 'Pass Incompletion',
                      'Fumble Recovery (Opponent)', 'Passing Touchdown', 'Rushing Touchdown',
                      'Pass Interception Return', 'Fumble Recovery (Own)',
                      'Interception Return Touchdown', 'Fumble Return Touchdown', 'Safety')
    AND {_NOT_NULL} AND NOT isnan(ppa)
    AND (period = 1
         OR (period = 2 AND abs(defense_score - offense_score) <= 36)
         OR (period = 3 AND abs(defense_score - offense_score) <= 26)
         OR (period = 4 AND abs(defense_score - offense_score) <= 20))
),
repaired AS (
  SELECT *, CASE WHEN distance = 0 THEN 1 ELSE distance END AS dist FROM scrimmage
),
labelled AS (
  SELECT play_id, game_id, season, week, season_type, period, offense, offense_conference, defense,
         play_type, down, dist AS distance, yards_gained,
         yards_gained::DOUBLE / dist AS yards_dist, ppa,
         CASE WHEN play_type IN ('Sack', 'Pass Incompletion', 'Fumble Recovery (Opponent)',
                                 'Fumble Recovery (Own)', 'Pass Interception',
                                 'Interception Return Touchdown', 'Fumble Return Touchdown',
                                 'Safety') THEN 0
              WHEN down = 1 AND yards_gained::DOUBLE / dist >= 0.5 THEN 1
              WHEN down = 2 AND yards_gained::DOUBLE / dist >= 0.7 THEN 1
              WHEN down >= 3 AND yards_gained::DOUBLE / dist >= 1 THEN 1
              ELSE 0 END::INTEGER AS success,
         contains(play_text, 'pass') AS pass_play,
         contains(play_text, 'run') AS run_play,
         CASE WHEN down = 1 OR (down = 2 AND dist < 8) OR (down >= 3 AND dist < 5) THEN 'standard'
              WHEN (down = 2 AND dist >= 8) OR (down >= 3 AND dist >= 5) THEN 'passing'
         END AS situation
  FROM repaired
)"""


LABELLED_PLAYS_CTE = labelled_cte()

SCRIMMAGE_PLAY_LABELS_SQL = f"""
WITH {LABELLED_PLAYS_CTE}
SELECT play_id, game_id, season, week, offense, defense, play_type, down, distance,
       yards_gained, yards_dist, ppa, success, pass_play, run_play, situation
FROM labelled
"""


def _pct(metric: str, table: str, by_season: bool) -> str:
    """Averaged percentile rank of ``metric`` in ``table`` (rows with a value only)."""
    same = " AND b.season = a.season" if by_season else ""
    key = "season, team" if by_season else "team"
    return f"""
  SELECT {key}, {metric},
         ((SELECT count(*) FROM {table} b WHERE b.{metric} < a.{metric}{same})
          + ((SELECT count(*) FROM {table} b WHERE b.{metric} = a.{metric}{same}) + 1) / 2.0)
         / (SELECT count(*) FROM {table} b WHERE b.{metric} IS NOT NULL{same}) AS r
  FROM {table} a WHERE {metric} IS NOT NULL"""


def _metric_cte(name: str, side: str, value: str, where: str, by_season: bool) -> str:
    key = "season, " if by_season else ""
    return f"""
{name}_v AS (
  SELECT {key}{side} AS team, avg({value})::DOUBLE AS {name} FROM labelled WHERE {where}
  GROUP BY {key}{side}
),
{name}_r AS ({_pct(name, f"{name}_v", by_season)}
)"""


_METRICS = [
    ("offense_success", "offense", "success", "TRUE"),
    ("passing_o_success", "offense", "success", "pass_play"),
    ("rushing_o_success", "offense", "success", "run_play"),
    ("offense_isoppp", "offense", "ppa::DECIMAL(38,18)", "success = 1"),
    ("pass_o_isoppp", "offense", "ppa::DECIMAL(38,18)", "success = 1 AND pass_play"),
    ("rush_o_isoppp", "offense", "ppa::DECIMAL(38,18)", "success = 1 AND run_play"),
    ("defense_success", "defense", "success", "TRUE"),
    ("passing_d_success", "defense", "success", "pass_play"),
    ("rushing_d_success", "defense", "success", "run_play"),
    ("defense_isoppp", "defense", "ppa::DECIMAL(38,18)", "success = 1"),
    ("pass_d_isoppp", "defense", "ppa::DECIMAL(38,18)", "success = 1 AND pass_play"),
    ("rush_d_isoppp", "defense", "ppa::DECIMAL(38,18)", "success = 1 AND run_play"),
]
_RANK_NAMES = [
    "o_success_rank", "pass_o_success_rank", "rush_o_success_rank", "o_isoppp_rank",
    "pass_o_isoppp_rank", "rush_o_isoppp_rank", "d_success_rank", "pass_d_success_rank",
    "rush_d_success_rank", "d_isoppp_rank", "pass_d_isoppp_rank", "rush_d_isoppp_rank",
]


def team_profiles_sql(source_ctes: str = "", source: str = "plays", by_season: bool = False) -> str:
    """Team profile SQL over ``source`` (optionally defined by ``source_ctes``),
    one aggregate and one left join per metric; ``by_season`` ranks each
    season on its own and adds a leading season column."""
    ctes = ",".join(_metric_cte(n, s, v, w, by_season) for n, s, v, w in _METRICS)
    key = "season, " if by_season else ""
    run_rates = f""",
std_run AS (SELECT {key}offense AS team, avg(run_play::INTEGER) AS std_downs_run_rate
            FROM labelled WHERE situation = 'standard' GROUP BY {key}offense),
pass_run AS (SELECT {key}offense AS team, avg(run_play::INTEGER) AS pass_downs_run_rate
             FROM labelled WHERE situation = 'passing' GROUP BY {key}offense)"""
    on_season = " AND {t}.season = offense_success_r.season" if by_season else ""
    cols = []
    joins = []
    for (name, *_), rank in zip(_METRICS, _RANK_NAMES):
        cols.append(f"{name}_r.{name}, {name}_r.r AS {rank}")
        if name != "offense_success":
            joins.append(f"LEFT JOIN {name}_r ON {name}_r.team = offense_success_r.team"
                         + on_season.format(t=f"{name}_r"))
    cols.insert(6, "std_run.std_downs_run_rate, pass_run.pass_downs_run_rate")
    for t in ("std_run", "pass_run"):
        joins.append(f"LEFT JOIN {t} ON {t}.team = offense_success_r.team" + on_season.format(t=t))
    lead = "offense_success_r.season, " if by_season else ""
    return (f"WITH {source_ctes}{labelled_cte(source)},{ctes}{run_rates}\n"
            f"SELECT {lead}offense_success_r.team, {', '.join(cols)}\n"
            f"FROM offense_success_r\n" + "\n".join(joins) + "\n")


TEAM_PROFILES_SQL = team_profiles_sql()
TEAM_PROFILES_BY_SEASON_SQL = team_profiles_sql(by_season=True)

OFFENSE_SUCCESS_RANK_SQL = f"""
WITH {LABELLED_PLAYS_CTE},
per_team AS (SELECT offense AS team, avg(success) AS offense_success FROM labelled GROUP BY offense)
SELECT team, offense_success,
       (rank() OVER (ORDER BY offense_success) - 1
        + (count(*) OVER (PARTITION BY offense_success) + 1) / 2.0) / count(*) OVER () AS o_success_rank
FROM per_team
"""

SITUATIONAL_RUN_RATES_SQL = f"""
WITH {LABELLED_PLAYS_CTE}
SELECT offense AS team,
       count(*) FILTER (WHERE situation = 'standard') AS std_downs_plays,
       avg(run_play::INTEGER) FILTER (WHERE situation = 'standard') AS std_downs_run_rate,
       count(*) FILTER (WHERE situation = 'passing') AS pass_downs_plays,
       avg(run_play::INTEGER) FILTER (WHERE situation = 'passing') AS pass_downs_run_rate
FROM labelled GROUP BY offense
"""

_SPLIT_ROWS = """
sided AS (
  SELECT 'offense' AS side, offense AS team, * FROM labelled
  UNION ALL
  SELECT 'defense' AS side, defense AS team, * FROM labelled
),
split_rows AS (
  SELECT 'all' AS split, * FROM sided
  UNION ALL SELECT 'pass' AS split, * FROM sided WHERE pass_play
  UNION ALL SELECT 'rush' AS split, * FROM sided WHERE run_play
)"""

SUCCESS_RATE_BY_SIDE_SPLIT_SQL = f"""
WITH {LABELLED_PLAYS_CTE},{_SPLIT_ROWS},
agg AS (SELECT side, split, team, count(*) AS plays, avg(success) AS success_rate
        FROM split_rows GROUP BY side, split, team)
SELECT side, split, team, plays, success_rate,
       (rank() OVER (PARTITION BY side, split ORDER BY success_rate) - 1
        + (count(*) OVER (PARTITION BY side, split, success_rate) + 1) / 2.0)
       / count(*) OVER (PARTITION BY side, split) AS success_rank
FROM agg
"""

ISOPPP_BY_SIDE_SPLIT_SQL = f"""
WITH {LABELLED_PLAYS_CTE},{_SPLIT_ROWS},
agg AS (SELECT side, split, team, count(*) AS successful_plays, avg(ppa::DECIMAL(38,18))::DOUBLE AS isoppp
        FROM split_rows WHERE success = 1 GROUP BY side, split, team)
SELECT side, split, team, successful_plays, isoppp,
       (rank() OVER (PARTITION BY side, split ORDER BY isoppp) - 1
        + (count(*) OVER (PARTITION BY side, split, isoppp) + 1) / 2.0)
       / count(*) OVER (PARTITION BY side, split) AS isoppp_rank
FROM agg
"""

COMPETITIVE_PLAYS_SQL = """
SELECT * FROM plays
WHERE period = 1
   OR (period = 2 AND abs(offense_score - defense_score) <= 36)
   OR (period = 3 AND abs(offense_score - defense_score) <= 26)
   OR (period = 4 AND abs(offense_score - defense_score) <= 20)
"""

NORMALIZED_FIELD_POSITION_SQL = """
WITH s1 AS (SELECT play_id, offense, away, yard_line AS yard_line_in, distance AS distance_in,
                   CASE WHEN offense = away THEN 100 - yard_line ELSE yard_line END AS y1
            FROM plays WHERE yard_line IS NOT NULL AND distance IS NOT NULL),
     s2 AS (SELECT *, CASE WHEN y1 = 100 THEN 99 ELSE y1 END AS y2 FROM s1),
     s3 AS (SELECT *, CASE WHEN y2 = 0 THEN 1 ELSE y2 END AS y3,
                      CASE WHEN distance_in = 0 THEN 1 ELSE distance_in END AS d FROM s2)
SELECT play_id, offense, away, yard_line_in, distance_in,
       CASE WHEN y3 + d > 100 THEN 100 - y3 ELSE y3 END AS yard_line, d AS distance
FROM s3
"""

CONFERENCE_SUCCESS_RANKS_SQL = f"""
WITH {LABELLED_PLAYS_CTE},
agg AS (SELECT season, offense_conference AS conference, offense AS team, count(*) AS plays,
               avg(success) AS success_rate, avg(ppa::DECIMAL(38,18)) FILTER (WHERE success = 1)::DOUBLE AS isoppp
        FROM labelled GROUP BY season, offense_conference, offense)
SELECT season, conference, team, plays, success_rate,
       (rank() OVER (PARTITION BY season, conference ORDER BY success_rate) - 1
        + (count(*) OVER (PARTITION BY season, conference, success_rate) + 1) / 2.0)
       / count(success_rate) OVER (PARTITION BY season, conference) AS success_rank,
       isoppp,
       CASE WHEN isoppp IS NOT NULL THEN
       (rank() OVER (PARTITION BY season, conference ORDER BY isoppp NULLS LAST) - 1
        + (count(*) OVER (PARTITION BY season, conference, isoppp) + 1) / 2.0)
       / count(isoppp) OVER (PARTITION BY season, conference) END AS isoppp_rank
FROM agg
"""

WEEKLY_CUMULATIVE_SUCCESS_SQL = f"""
WITH {LABELLED_PLAYS_CTE},
reg AS (SELECT * FROM labelled WHERE season_type = 'regular'),
weeks AS (SELECT DISTINCT season, week FROM reg),
teams AS (SELECT season, offense AS team, min(week) AS first_week FROM reg GROUP BY 1, 2),
todate AS (
  SELECT w.season, w.week, t.team,
         (SELECT count(*) FROM reg r WHERE r.season = w.season AND r.offense = t.team AND r.week <= w.week) AS plays_to_date,
         (SELECT avg(success) FROM reg r WHERE r.season = w.season AND r.offense = t.team AND r.week <= w.week) AS success_to_date
  FROM weeks w JOIN teams t ON t.season = w.season AND t.first_week <= w.week
)
SELECT season, week, team, plays_to_date, success_to_date,
       (rank() OVER (PARTITION BY season, week ORDER BY success_to_date) - 1
        + (count(*) OVER (PARTITION BY season, week, success_to_date) + 1) / 2.0)
       / count(*) OVER (PARTITION BY season, week) AS rank_to_date
FROM todate
"""

TEAM_GAME_EFFICIENCY_SQL = f"""
WITH {LABELLED_PLAYS_CTE}
SELECT game_id, offense AS team, min(defense) AS defense, count(*) AS plays,
       avg(success) AS success_rate, avg(ppa::DECIMAL(38,18)) FILTER (WHERE success = 1)::DOUBLE AS isoppp,
       avg(pass_play::INTEGER) AS pass_share, avg(run_play::INTEGER) AS run_share
FROM labelled GROUP BY game_id, offense
"""

SUCCESS_BY_DOWN_DISTANCE_SQL = f"""
WITH {LABELLED_PLAYS_CTE}
SELECT season, down,
       CASE WHEN distance <= 2 THEN '1-2' WHEN distance <= 6 THEN '3-6'
            WHEN distance <= 10 THEN '7-10' ELSE '11+' END AS distance_band,
       count(*) AS plays, avg(success) AS success_rate,
       avg(ppa::DECIMAL(38,18)) FILTER (WHERE success = 1)::DOUBLE AS isoppp,
       avg(pass_play::INTEGER) AS pass_share
FROM labelled GROUP BY 1, 2, 3
"""

SITUATIONAL_CUBE_SQL = f"""
WITH {LABELLED_PLAYS_CTE},
banded AS (
  SELECT season, down, period, success, ppa,
         CASE WHEN distance <= 2 THEN '1-2' WHEN distance <= 6 THEN '3-6'
              WHEN distance <= 10 THEN '7-10' ELSE '11+' END AS distance_band
  FROM labelled)
SELECT season, down, distance_band, period, count(*) AS plays, avg(success) AS success_rate,
       avg(ppa::DECIMAL(38,18)) FILTER (WHERE success = 1)::DOUBLE AS isoppp
FROM banded GROUP BY CUBE (season, down, distance_band, period) HAVING count(*) > 0
"""
