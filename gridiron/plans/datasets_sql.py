"""Reference SQL (DuckDB dialect) for the filtered scans and box-score jobs,
at each job's default parameters."""

SEASON_PLAYS_SQL = """
SELECT * FROM plays WHERE season = 2019 AND season_type = 'regular' AND week >= 1 AND week < 15
"""

PREDICTED_POINTS_BY_DOWN_SQL = """
SELECT down, distance, yard_line, predicted_points FROM predicted_points
WHERE down IN (1, 2, 3, 4) AND distance BETWEEN 1 AND 99
"""

PLAYER_GAME_LOGS_SQL = """
SELECT * FROM player_game_stats WHERE season = 2019 AND season_type = 'regular' AND week BETWEEN 1 AND 14
"""

BETTING_LINES_BY_WEEK_SQL = """
SELECT * FROM betting_lines WHERE season = 2019 AND season_type = 'regular' AND week BETWEEN 1 AND 14
"""

GAME_INFO_SQL = """
SELECT * FROM games WHERE season = 2019 AND season_type = 'regular' AND week BETWEEN 1 AND 14
"""

TEAM_RECRUITING_CLASSES_SQL = """
SELECT year, rank, team, points FROM team_recruiting WHERE year = 2019
"""

PLAYER_RECRUITS_SQL = """
SELECT * FROM recruits WHERE year = 2019 AND recruit_type = 'HighSchool'
"""

GAME_WIN_PROBABILITY_SQL = """
SELECT * FROM win_probability
WHERE NOT adjust_for_spread AND game_id = (SELECT min(game_id) FROM win_probability)
"""

PLAYER_USAGE_FLAT_SQL = """
SELECT season, player_id, name, position, team, conference, exclude_garbage_time,
       usage.overall AS overall, usage.pass AS pass, usage.rush AS rush,
       usage.first_down AS first_down, usage.second_down AS second_down,
       usage.third_down AS third_down, usage.standard_downs AS standard_downs,
       usage.passing_downs AS passing_downs
FROM player_usage WHERE season = 2019 AND NOT exclude_garbage_time
"""

PLAYER_PLAY_STATS_FOR_GAME_SQL = """
SELECT * FROM player_play_stats WHERE season = 2019
"""

SEASON_PLAYER_PLAY_STATS_SQL = """
SELECT * FROM player_play_stats s
WHERE season = 2019
  AND game_id IN (SELECT game_id FROM games
                  WHERE season = 2019 AND season_type = 'regular' AND week BETWEEN 1 AND 14)
"""

BOX_SECTION_ROWS_SQL = """
SELECT game_id, (generate_subscripts(teams.havoc, 1) - 1)::INTEGER AS position,
       unnest(teams.havoc, recursive := true)
FROM box_scores
"""

PLAYER_BOX_USAGE_ROWS_SQL = """
SELECT game_id, (generate_subscripts(players.usage, 1) - 1)::INTEGER AS position_in_array,
       unnest(players.usage, recursive := true)
FROM box_scores
"""

TEAM_BOX_SCORE_SQL = """
WITH lens AS (
  SELECT game_id, teams,
         greatest(coalesce(len(teams.explosiveness), 0), coalesce(len(teams.success_rates), 0),
                  coalesce(len(teams.rushing), 0), coalesce(len(teams.ppa), 0),
                  coalesce(len(teams.havoc), 0), coalesce(len(teams.scoring_opportunities), 0)) AS n
  FROM box_scores
),
pos AS (SELECT game_id, teams, unnest(range(1, n + 1)) AS i FROM lens)
SELECT game_id,
       teams.explosiveness[i].overall.total AS overall_explosive,
       teams.success_rates[i].team AS team,
       teams.success_rates[i].overall AS overall,
       teams.success_rates[i].standard_downs AS standard_downs,
       teams.success_rates[i].passing_downs AS passing_downs,
       teams.rushing[i].power_success AS power_success,
       teams.rushing[i].stuff_rate AS stuff_rate,
       teams.rushing[i].line_yards AS line_yards,
       teams.rushing[i].line_yards_avg AS line_yards_avg,
       teams.rushing[i].second_level_yards AS second_level_yards,
       teams.rushing[i].open_field_yards AS open_field_yards,
       teams.ppa[i].plays AS plays_ppa,
       teams.ppa[i].overall.total AS overall_ppa,
       teams.ppa[i].passing.total AS passing_ppa,
       teams.ppa[i].rushing.total AS rushing_ppa,
       teams.havoc[i].total AS total,
       teams.havoc[i].front_seven AS front_seven,
       teams.havoc[i].db AS db,
       teams.scoring_opportunities[i].opportunities AS opportunities,
       teams.scoring_opportunities[i].points AS points,
       teams.scoring_opportunities[i].points_per_opportunity AS points_per_opportunity
FROM pos
"""

PLAYER_BOX_SCORE_SQL = """
WITH p AS (SELECT game_id, unnest(players.ppa) AS r FROM box_scores),
     u AS (SELECT game_id, unnest(players.usage) AS r FROM box_scores)
SELECT coalesce(p.game_id, u.game_id) AS game_id,
       coalesce(p.r.player, u.r.player) AS player,
       p.r.team AS team, p.r.position AS position, p.r.average AS average,
       p.r.cumulative AS cumulative,
       u.r.total AS total, u.r.quarter1 AS quarter1, u.r.quarter2 AS quarter2,
       u.r.quarter3 AS quarter3, u.r.quarter4 AS quarter4, u.r.rushing AS rushing,
       u.r.passing AS passing
FROM p FULL OUTER JOIN u ON p.game_id = u.game_id AND p.r.player = u.r.player
"""
