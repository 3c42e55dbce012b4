"""Reference SQL (DuckDB dialect) for havoc against allowed success."""

from gridiron.plans.profiles_sql import LABELLED_PLAYS_CTE

HAVOC_VS_SUCCESS_SQL = f"""
WITH {LABELLED_PLAYS_CTE},
allowed AS (SELECT season, game_id, defense, count(*) AS plays, avg(success) AS allowed_success
            FROM labelled GROUP BY season, game_id, defense),
havoc AS (SELECT game_id, h.team AS defense, h.total AS havoc
          FROM (SELECT game_id, unnest(teams.havoc) AS h FROM box_scores)),
j AS (SELECT a.*, h.havoc FROM allowed a JOIN havoc h USING (game_id, defense)
      WHERE h.havoc IS NOT NULL)
SELECT season, count(*) AS games, avg(havoc) AS mean_havoc,
       avg(allowed_success) AS mean_allowed_success,
       CASE WHEN count(*) >= 3 AND var_pop(havoc) > 0 AND var_pop(allowed_success) > 0
            THEN corr(havoc, allowed_success) END AS pearson
FROM j GROUP BY season
"""
