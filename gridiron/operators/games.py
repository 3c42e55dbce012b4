"""Game-level building blocks: current played games and per-side rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.operators.landing import latest_landing


def is_played() -> F.Column:
    return (F.coalesce(F.col("completed"), F.lit(False))
            & F.col("home_points").isNotNull() & F.col("away_points").isNotNull())


def current_played_games(games: DataFrame) -> DataFrame:
    """Latest landing per game_id, kept when completed with both scores known.

    The latest-landing step comes first, so a later landing that is not yet
    completed hides an earlier completed one.
    """
    return latest_landing(games, "game_id").where(is_played())


def team_sides(games: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per game, one per side: team, opponent, points for and against,
    conference, line scores and a home flag (a narrow ``inline``, no shuffle)."""
    def side(us: str, them: str, home: bool) -> F.Column:
        return F.struct(
            F.col(f"{us}_team").alias("team"), F.col(f"{them}_team").alias("opponent"),
            F.col(f"{us}_points").alias("points_for"), F.col(f"{them}_points").alias("points_against"),
            F.col(f"{us}_conference").alias("conference"),
            F.col(f"{us}_line_scores").alias("line_scores"),
            F.lit(home).alias("is_home"))
    keep = ["game_id", "season", "week", "season_type", "neutral_site", "conference_game",
            "start_date", *extra]
    return games.select(*keep, F.inline(F.array(side("home", "away", True),
                                                side("away", "home", False))))
