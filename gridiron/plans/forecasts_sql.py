"""Reference SQL (DuckDB dialect) for matchup features and similar team seasons.

Both are written as plain pairings, every game with every play known at its
start and every team season with every other, to check the jobs that avoid them.
"""

from gridiron.plans.profiles_sql import TEAM_PROFILES_BY_SEASON_SQL, labelled_cte


def _team_columns(side: str) -> str:
    return f"""
       count(*) FILTER (WHERE l.offense = g.{side}_team) AS {side}_plays,
       avg(success) FILTER (WHERE l.offense = g.{side}_team) AS {side}_success,
       avg(ppa) FILTER (WHERE l.offense = g.{side}_team AND success = 1) AS {side}_isoppp,
       count(*) FILTER (WHERE l.defense = g.{side}_team) AS {side}_plays_faced,
       avg(success) FILTER (WHERE l.defense = g.{side}_team) AS {side}_success_allowed,
       avg(ppa) FILTER (WHERE l.defense = g.{side}_team AND success = 1) AS {side}_isoppp_allowed"""


PREGAME_MATCHUP_FEATURES_SQL = f"""
WITH current_games AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC) = 1
),
seen AS (
  SELECT p.*, g.game_id AS asked, g.season AS asked_season
  FROM current_games g JOIN plays p ON p.landed_at < g.start_date
  QUALIFY row_number() OVER (PARTITION BY g.game_id, p.play_id ORDER BY p.landed_at DESC) = 1
),
known AS (
  SELECT * EXCLUDE (asked, asked_season) REPLACE (asked AS game_id) FROM seen
  WHERE season = asked_season AND game_id <> asked
),{labelled_cte("known")}
SELECT g.game_id, g.season, g.home_team, g.away_team,{_team_columns("home")},{_team_columns("away")}
FROM current_games g LEFT JOIN labelled l ON l.game_id = g.game_id
GROUP BY g.game_id, g.season, g.home_team, g.away_team
"""

_RANKS = ("o_success_rank", "pass_o_success_rank", "rush_o_success_rank", "o_isoppp_rank", "pass_o_isoppp_rank",
          "rush_o_isoppp_rank", "d_success_rank", "pass_d_success_rank", "rush_d_success_rank", "d_isoppp_rank",
          "pass_d_isoppp_rank", "rush_d_isoppp_rank")

SIMILAR_TEAM_SEASONS_SQL = f"""
WITH profiles AS MATERIALIZED (
  SELECT * FROM ({TEAM_PROFILES_BY_SEASON_SQL}) WHERE {" AND ".join(f"{r} IS NOT NULL" for r in _RANKS)}
),
pairs AS (
  SELECT a.season, a.team, b.season AS similar_season, b.team AS similar_team,
         round(sqrt({" + ".join(f"(a.{r} - b.{r}) ** 2" for r in _RANKS)}), 9) AS distance
  FROM profiles a JOIN profiles b ON a.season <> b.season OR a.team <> b.team
)
SELECT season, team, row_number() OVER (PARTITION BY season, team ORDER BY distance, similar_season, similar_team) AS place,
       similar_season, similar_team, distance
FROM pairs QUALIFY place <= 5
"""
