"""Reference SQL (DuckDB dialect) for the recruiting jobs."""

from gridiron.plans.games_sql import CURRENT_PLAYED_GAMES_CTE


def _norm(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '[\\s\\x{{00a0}}]+', ' ', 'g')))"


MATCHED_CTE = f"""
aliases AS (
  SELECT team_id, school, {_norm("school")} AS key, TRUE AS is_school FROM teams
  UNION ALL SELECT team_id, school, {_norm("abbreviation")}, FALSE FROM teams
  UNION ALL SELECT team_id, school, {_norm("a")}, FALSE FROM (SELECT team_id, school, unnest(alt_names) AS a FROM teams)
),
keys AS (
  SELECT key,
         count(DISTINCT team_id) FILTER (WHERE is_school) AS n_school,
         min(team_id) FILTER (WHERE is_school) AS school_id,
         count(DISTINCT team_id) FILTER (WHERE NOT is_school) AS n_alias,
         min(team_id) FILTER (WHERE NOT is_school) AS alias_id
  FROM aliases WHERE key IS NOT NULL AND key <> '' GROUP BY key
),
matched AS (
  SELECT r.*,
         CASE WHEN {_norm("r.committed_to")} IS NULL OR {_norm("r.committed_to")} = '' THEN 'uncommitted'
              WHEN k.n_school = 1 THEN 'school' WHEN k.n_school > 1 THEN 'ambiguous'
              WHEN k.n_alias = 1 THEN 'alias' WHEN k.n_alias > 1 THEN 'ambiguous'
              ELSE 'none' END AS match,
         CASE WHEN k.n_school = 1 THEN k.school_id WHEN coalesce(k.n_school, 0) = 0 AND k.n_alias = 1
              THEN k.alias_id END AS matched_id
  FROM {{source}} r LEFT JOIN keys k ON k.key = {_norm("r.committed_to")}
)"""

RECRUITS_MATCHED_TO_TEAMS_SQL = f"""
WITH {MATCHED_CTE.replace("{source}", "recruits")}
SELECT m.recruit_id, m.year, m.committed_to,
       CASE WHEN m.match IN ('school', 'alias') THEN m.matched_id END AS team_id,
       CASE WHEN m.match IN ('school', 'alias') THEN t.school END AS school, m.match
FROM matched m LEFT JOIN teams t ON t.team_id = m.matched_id
"""

LISTINGS_CTE = """
listings AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY recruit_id ORDER BY rating DESC) AS rk FROM recruits)
  WHERE rk = 1
)"""

RECRUITING_CLASS_SUMMARY_SQL = f"""
WITH {LISTINGS_CTE},{MATCHED_CTE.replace("{source}", "listings")}
SELECT m.year, m.matched_id AS team_id, min(t.school) AS school, count(*) AS recruits,
       avg(m.rating) AS avg_rating, count(*) FILTER (WHERE m.stars = 5) AS five_stars,
       count(*) FILTER (WHERE m.stars = 4) AS four_stars,
       count(*) FILTER (WHERE m.stars = 3) AS three_stars, max(m.rating) AS top_rating
FROM matched m JOIN teams t ON t.team_id = m.matched_id
WHERE m.match IN ('school', 'alias')
GROUP BY m.year, m.matched_id
"""

BLUE_CHIP_RATIO_SQL = f"""
WITH {LISTINGS_CTE},{MATCHED_CTE.replace("{source}", "listings")},
m AS (SELECT * FROM matched WHERE match IN ('school', 'alias')),
y AS (SELECT DISTINCT matched_id AS team_id, year FROM m),
c AS (
  SELECT y.year, y.team_id,
         (SELECT count(*) FROM m WHERE m.matched_id = y.team_id AND m.year BETWEEN y.year - 3 AND y.year
            AND m.stars IS NOT NULL) AS signees,
         (SELECT count(*) FROM m WHERE m.matched_id = y.team_id AND m.year BETWEEN y.year - 3 AND y.year
            AND m.stars >= 4) AS blue_chips
  FROM y
)
SELECT year, team_id, signees, blue_chips, CASE WHEN signees > 0 THEN blue_chips / signees END AS ratio
FROM c
"""

RECRUIT_GEOGRAPHY_SQL = f"""
WITH {LISTINGS_CTE},
s AS (SELECT *, CASE WHEN upper(trim(state_province)) <> '' THEN upper(trim(state_province)) END AS state
      FROM listings)
SELECT year, state, count(*) AS recruits, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE stars >= 4) AS blue_chips,
       count(*) FILTER (WHERE trim(committed_to) <> '') AS committed
FROM s GROUP BY year, state
"""

RECRUITING_VS_WINS_SQL = f"""
WITH {CURRENT_PLAYED_GAMES_CTE},
sides AS (
  SELECT season, home_team AS team, home_points > away_points AS won FROM played
  UNION ALL SELECT season, away_team, away_points > home_points FROM played
),
wins AS (SELECT season, team, avg(won::INTEGER) AS win_share FROM sides GROUP BY 1, 2),
rec AS (
  SELECT w.season, w.team,
         (SELECT avg(points) FROM team_recruiting r
          WHERE r.team = w.team AND r.year BETWEEN w.season - 3 AND w.season) AS recruiting,
         w.win_share
  FROM wins w
),
both_ AS (SELECT * FROM rec WHERE recruiting IS NOT NULL)
SELECT season, count(*) AS teams,
       CASE WHEN var_pop(recruiting) > 0 AND var_pop(win_share) > 0
            THEN corr(recruiting, win_share) END AS pearson
FROM both_ GROUP BY season HAVING count(*) >= 3
"""

RECRUIT_OUTCOMES_SQL = r"""
WITH l AS (SELECT * FROM recruits
           QUALIFY row_number() OVER (PARTITION BY recruit_id ORDER BY rating DESC NULLS LAST) = 1),
c AS (SELECT athlete_id, count(DISTINCT game_id) AS games,
             coalesce(sum(CASE WHEN regexp_full_match(trim(stat), '[+-]?[0-9]+') THEN CAST(trim(stat) AS BIGINT) END)
                      FILTER (WHERE stat_type = 'YDS' AND category IN ('passing', 'rushing', 'receiving')), 0) AS yards
      FROM (SELECT DISTINCT * FROM player_game_stats) WHERE athlete_id IS NOT NULL GROUP BY athlete_id)
SELECT year, stars, count(*) AS recruits, count(games) AS played, avg(games) AS mean_games, avg(yards) AS mean_yards
FROM l LEFT JOIN c USING (athlete_id)
GROUP BY year, stars
"""

RECRUIT_SCHOOL_SUGGESTIONS_SQL = f"""
WITH aliases AS (
  SELECT {_norm("school")} AS key FROM teams UNION SELECT {_norm("abbreviation")} FROM teams
  UNION SELECT {_norm("a")} FROM (SELECT unnest(alt_names) AS a FROM teams)),
texts AS (
  SELECT {_norm("school_text")} AS school_text, count(DISTINCT report_id) AS reports
  FROM commitment_reports GROUP BY 1),
pairs AS (
  SELECT x.school_text, t.team_id, t.school, x.reports,
         levenshtein(x.school_text, {_norm("t.school")}) AS distance
  FROM texts x CROSS JOIN teams t
  WHERE x.school_text <> '' AND x.school_text NOT IN (SELECT key FROM aliases WHERE key IS NOT NULL))
SELECT school_text, team_id, school, distance,
       rank() OVER (PARTITION BY school_text ORDER BY distance) AS place, reports
FROM pairs WHERE distance <= 2
"""
