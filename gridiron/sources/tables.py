"""Landed tables: names, declared schemas and readers.

A dataset root holds one Parquet dataset per table (``<root>/<name>.parquet``,
a file or a folder of part files).  Readers never infer more than Parquet
already records, and check that the columns a job needs are present.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared layouts of the landed tables, as the statistics service delivers them.
PLAYS_DDL = (
    "play_id bigint, game_id bigint, drive_id bigint, drive_number bigint, play_number bigint, "
    "season bigint, week bigint, season_type string, offense string, offense_conference string, "
    "defense string, defense_conference string, home string, away string, offense_score bigint, "
    "defense_score bigint, period bigint, clock struct<minutes:bigint,seconds:bigint>, "
    "offense_timeouts bigint, defense_timeouts bigint, yard_line bigint, yards_to_goal bigint, "
    "down bigint, distance bigint, yards_gained bigint, scoring boolean, play_type string, "
    "play_text string, ppa double, wallclock timestamp, landed_at timestamp"
)

GAMES_DDL = (
    "game_id bigint, season bigint, week bigint, season_type string, start_date timestamp, "
    "start_time_tbd boolean, completed boolean, neutral_site boolean, conference_game boolean, "
    "attendance bigint, venue string, home_id bigint, home_team string, home_conference string, "
    "home_points bigint, home_line_scores array<bigint>, home_post_win_prob double, "
    "home_pregame_elo bigint, away_id bigint, away_team string, away_conference string, "
    "away_points bigint, away_line_scores array<bigint>, away_post_win_prob double, "
    "away_pregame_elo bigint, excitement_index double, notes string, landed_at timestamp"
)

WIN_PROBABILITY_DDL = (
    "game_id bigint, play_id bigint, play_number bigint, home_id bigint, home string, "
    "away_id bigint, away string, spread double, home_ball boolean, home_score bigint, "
    "away_score bigint, time_remaining bigint, yard_line bigint, down bigint, distance bigint, "
    "home_win_prob double, adjust_for_spread boolean"
)

TEAMS_DDL = (
    "team_id bigint, school string, mascot string, abbreviation string, conference string, "
    "classification string, color string, alt_names array<string>, "
    "location struct<latitude:double,longitude:double>"
)

PLAYER_PLAY_STATS_DDL = (
    "game_id bigint, season bigint, week bigint, season_type string, team string, conference string, "
    "opponent string, team_score bigint, opponent_score bigint, drive_id bigint, play_id bigint, "
    "period bigint, clock_minutes bigint, clock_seconds bigint, yards_to_goal bigint, down bigint, "
    "distance bigint, athlete_id bigint, athlete_name string, stat_type string, stat bigint"
)

PLAYER_GAME_STATS_DDL = (
    "game_id bigint, season bigint, week bigint, season_type string, team_id bigint, team string, "
    "conference string, home_away string, points bigint, category string, stat_type string, "
    "athlete_id bigint, athlete_name string, stat string"
)

BETTING_LINES_DDL = (
    "game_id bigint, season bigint, week bigint, season_type string, start_date timestamp, "
    "home_team string, home_conference string, home_score bigint, away_team string, "
    "away_conference string, away_score bigint, lines array<struct<provider:string,spread:string,"
    "formatted_spread:string,spread_open:string,over_under:string,over_under_open:string,"
    "home_moneyline:bigint,away_moneyline:bigint>>"
)

PLAYER_USAGE_DDL = (
    "season bigint, player_id bigint, name string, position string, team string, conference string, "
    "exclude_garbage_time boolean, usage struct<overall:double,pass:double,rush:double,"
    "first_down:double,second_down:double,third_down:double,standard_downs:double,passing_downs:double>"
)

RECRUITS_DDL = (
    "recruit_id bigint, athlete_id bigint, recruit_type string, year bigint, ranking bigint, "
    "name string, school string, committed_to string, position string, height double, weight bigint, "
    "stars bigint, rating double, city string, state_province string, country string, "
    "hometown_info struct<latitude:double,longitude:double,fips_code:string>"
)

TEAM_RECRUITING_DDL = "year bigint, rank bigint, team string, points double"

PREDICTED_POINTS_DDL = "down bigint, distance bigint, yard_line bigint, predicted_points double"

# A box score splits its figures by quarter, and players' also by play type.
_QUARTERS = "total:double,quarter1:double,quarter2:double,quarter3:double,quarter4:double"
_SPLIT = f"struct<{_QUARTERS}>"
_PLAYER_SPLIT = f"{_QUARTERS},rushing:double,passing:double"
_TEAM_PPA = f"array<struct<team:string,plays:bigint,overall:{_SPLIT},passing:{_SPLIT},rushing:{_SPLIT}>>"

BOX_SCORES_DDL = (
    f"game_id bigint, teams struct<ppa:{_TEAM_PPA},cumulative_ppa:{_TEAM_PPA},"
    f"success_rates:array<struct<team:string,overall:{_SPLIT},standard_downs:{_SPLIT},passing_downs:{_SPLIT}>>,"
    f"explosiveness:array<struct<team:string,overall:{_SPLIT}>>,"
    "rushing:array<struct<team:string,power_success:double,stuff_rate:double,line_yards:double,"
    "line_yards_avg:double,second_level_yards:double,open_field_yards:double>>,"
    "havoc:array<struct<team:string,total:double,front_seven:double,db:double>>,"
    "scoring_opportunities:array<struct<team:string,opportunities:bigint,points:bigint,"
    "points_per_opportunity:double>>,"
    "field_position:array<struct<team:string,average_start:double,average_starting_predicted_points:double>>>, "
    f"players struct<usage:array<struct<player:string,team:string,position:string,{_PLAYER_SPLIT}>>,"
    f"ppa:array<struct<player:string,team:string,position:string,average:struct<{_PLAYER_SPLIT}>,"
    f"cumulative:struct<{_PLAYER_SPLIT}>>>>"
)

TABLE_DDL = {
    "teams": TEAMS_DDL, "games": GAMES_DDL, "plays": PLAYS_DDL, "player_play_stats": PLAYER_PLAY_STATS_DDL,
    "player_game_stats": PLAYER_GAME_STATS_DDL, "win_probability": WIN_PROBABILITY_DDL,
    "betting_lines": BETTING_LINES_DDL, "box_scores": BOX_SCORES_DDL, "player_usage": PLAYER_USAGE_DDL,
    "recruits": RECRUITS_DDL, "team_recruiting": TEAM_RECRUITING_DDL, "predicted_points": PREDICTED_POINTS_DDL,
}

TABLES = tuple(TABLE_DDL)

#: Tables of reports that are only read, in the form they were saved.
REPORT_TABLES = ("drives", "scoreboard", "commitment_reports")


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, naming every missing column, when ``df`` lacks a needed one."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, root: str, name: str,
               required: Iterable[str] = ()) -> DataFrame:
    """Read one landed table; the scan is lazy, so later filters and projections
    are pushed into the Parquet reader."""
    df = spark.read.parquet(table_path(root, name))
    return require_columns(df, required, name)
