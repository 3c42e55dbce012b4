"""Filtered scans of the landed tables.

Each job selects rows by season, week range, game, team or player and
returns them unchanged.  Filters are plain comparisons on scan columns, so
Catalyst pushes them into the Parquet reader (and prunes partitions where a
dataset is partitioned by them).  Optional filters: ``None`` means "not
given"; 0 and the empty string are values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.filters import either, match, week_range, where_all
from gridiron.operators.nested import explode_section, flatten_struct
from gridiron.operators import nested
from gridiron.sources.tables import read_table

# Distances of real expected-points requests (1 to 99 yards to gain).
PREDICTED_POINTS_DISTANCES = (1, 99)
# Regular-season weeks that make up a season's game list.
SEASON_GAME_WEEKS = (1, 15)


def season_plays(spark: SparkSession, root: str, year: int = 2019, season_type: str = "regular",
                 week_start: int = 1, week_end: int | None = 15) -> DataFrame:
    """Play-by-play rows of one season type and year over ``[week_start, week_end)``."""
    return week_range(read_table(spark, root, "plays"), year, season_type, week_start, week_end)


def predicted_points_by_down(spark: SparkSession, root: str,
                             downs: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Expected points for the given downs, distances 1 to 99 and every yard line."""
    lo, hi = PREDICTED_POINTS_DISTANCES
    pp = read_table(spark, root, "predicted_points", ["down", "distance", "yard_line"])
    return pp.where(F.col("down").isin(*downs) & F.col("distance").between(lo, hi)).select(
        "down", "distance", "yard_line", "predicted_points")


def player_game_logs(spark: SparkSession, root: str, year: int = 2019, season_type: str = "regular",
                     week_start: int = 1, week_end: int | None = 15) -> DataFrame:
    """Player box-score lines by game for one season type and year over a week range."""
    return week_range(read_table(spark, root, "player_game_stats"), year, season_type,
                      week_start, week_end)


def betting_lines_by_week(spark: SparkSession, root: str, year: int = 2019,
                          season_type: str = "regular", week_start: int = 1,
                          week_end: int | None = 15) -> DataFrame:
    """Betting lines by game over a week range, nested per game as landed."""
    return week_range(read_table(spark, root, "betting_lines"), year, season_type,
                      week_start, week_end)


def game_info(spark: SparkSession, root: str, year: int = 2019, season_type: str = "regular",
              week_start: int = 1, week_end: int | None = 15, team: str | None = None,
              home: str | None = None, away: str | None = None, conference: str | None = None,
              game_id: int | None = None) -> DataFrame:
    """Game facts over a week range with optional team, home, away, conference
    and game filters; ``team`` and ``conference`` match either side."""
    games = week_range(read_table(spark, root, "games"), year, season_type, week_start, week_end)
    return where_all(
        games,
        either(["home_team", "away_team"], team),
        either(["home_team"], home),
        either(["away_team"], away),
        either(["home_conference", "away_conference"], conference),
        either(["game_id"], game_id),
    )


def team_recruiting_classes(spark: SparkSession, root: str, year: int = 2019,
                            team: str | None = None) -> DataFrame:
    """Recruiting class ranking rows for one year, optionally one team."""
    tr = read_table(spark, root, "team_recruiting", ["year", "rank", "team", "points"])
    return match(tr, year=year, team=team).select("year", "rank", "team", "points")


def player_recruits(spark: SparkSession, root: str, year: int = 2019,
                    classification: str = "HighSchool", position: str | None = None,
                    state: str | None = None, team: str | None = None) -> DataFrame:
    """Individual recruit listings for one year and classification."""
    recruits = read_table(spark, root, "recruits")
    return match(recruits, year=year, recruit_type=classification, position=position,
                 state_province=state, committed_to=team)


def game_win_probability(spark: SparkSession, root: str, game_id: int | None = None,
                         adjust_for_spread: bool = False) -> DataFrame:
    """Per-play win probability of one game, plain or adjusted for the spread.

    Without a ``game_id`` it is the table's first game, the one of the smallest id.
    """
    wp = read_table(spark, root, "win_probability", ["game_id", "adjust_for_spread"])
    if game_id is None:
        game_id = wp.agg(F.min("game_id")).first()[0]
    return wp.where((F.col("adjust_for_spread") == F.lit(bool(adjust_for_spread)))
                    & (F.col("game_id") == F.lit(game_id)))


def player_usage_flat(spark: SparkSession, root: str, year: int = 2019,
                      exclude_garbage_time: bool = False, team: str | None = None,
                      conference: str | None = None, position: str | None = None,
                      player_id: int | None = None) -> DataFrame:
    """Player usage shares with the nested usage record spread into columns."""
    usage = read_table(spark, root, "player_usage", ["usage"])
    rows = match(usage, season=year, exclude_garbage_time=bool(exclude_garbage_time), team=team,
                 conference=conference, position=position, player_id=player_id)
    base = rows.select("season", "player_id", "name", "position", "team", "conference",
                       "exclude_garbage_time", "usage")
    return flatten_struct(base, "usage")


def player_play_stats_for_game(spark: SparkSession, root: str, year: int = 2019,
                               game_id: int | None = None, week: int | None = None,
                               team: str | None = None, athlete_id: int | None = None,
                               stat_type: str | None = None,
                               season_type: str | None = None) -> DataFrame:
    """Player-play stat rows of one season, optionally one game, week, team,
    athlete, stat type or season type."""
    stats = read_table(spark, root, "player_play_stats")
    return match(stats, season=year, game_id=game_id, week=week, team=team,
                 athlete_id=athlete_id, stat_type=stat_type, season_type=season_type)


def season_game_list(games: DataFrame, year: int) -> DataFrame:
    """Distinct game ids of a season's regular-season weeks 1 to 14."""
    lo, hi = SEASON_GAME_WEEKS
    return week_range(games, year, "regular", lo, hi).select("game_id").distinct()


def season_player_play_stats(spark: SparkSession, root: str, year: int = 2019,
                             week: int | None = None, team: str | None = None,
                             athlete_id: int | None = None, stat_type: str | None = None,
                             season_type: str | None = None) -> DataFrame:
    """Player-play stats for every game on the season's regular-season game list.

    A left-semi join, so a game listed twice never repeats stat rows; the
    game list never reaches the driver.
    """
    stats = player_play_stats_for_game(spark, root, year, None, week, team, athlete_id,
                                       stat_type, season_type)
    games = season_game_list(read_table(spark, root, "games"), year)
    return stats.join(games, "game_id", "left_semi")


def box_scores(spark: SparkSession, root: str, game_ids: Sequence[int] | None = None) -> DataFrame:
    """One nested box-score document per game, for all games or the given ones."""
    docs = read_table(spark, root, "box_scores", ["game_id", "teams", "players"])
    return docs if game_ids is None else docs.where(F.col("game_id").isin(*game_ids))


def team_box_score(spark: SparkSession, root: str, game_ids: Sequence[int] | None = None,
                   period: str = "total") -> DataFrame:
    """Advanced team box score: six sections side by side, one row per team."""
    return nested.team_box_score(box_scores(spark, root, game_ids), period)


def player_box_score(spark: SparkSession, root: str,
                     game_ids: Sequence[int] | None = None) -> DataFrame:
    """Advanced player box score: PPA and usage records merged per player."""
    return nested.player_box_score(box_scores(spark, root, game_ids))


def box_section_rows(spark: SparkSession, root: str, section: str = "havoc") -> DataFrame:
    """One team section of the advanced box score, one row per game and record."""
    return explode_section(box_scores(spark, root, None), f"teams.{section}")


def player_box_usage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Player usage records of the advanced box score, one row per game and record."""
    return explode_section(box_scores(spark, root, None), "players.usage",
                           position="position_in_array")
