"""Elo ratings replayed over every played game in time order.

The replay is sequential by definition: a game's update depends on both teams'
ratings after all their earlier games.  So time is cut into blocks of whole days
with a bounded number of games.  One task replays a block from the ratings at
its start and returns one row per team and season; the ratings at its end, one
number per team, open the next block.  Memory and the work of a task are bounded
by the block, and the result is exact whatever the schedule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.games import current_played_games
from gridiron.operators.landing import drop_stage, stage
from gridiron.session import fresh_dir
from gridiron.sources.tables import read_table

START_RATING = 1500.0
K_FACTOR = 20.0
HOME_EDGE = 55.0
# Games replayed by one task (more only if a single day has more).
BLOCK_GAMES = 50_000


def _replay(ratings: dict[str, float], k: float) -> Callable:
    """Plays one block's games in order, starting from ``ratings``."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, seasons = dict(ratings), {}
        for part in parts:
            for season, home, away, edge, result in part[["season", "home_team", "away_team", "edge", "result"]].itertuples(index=False):
                r_home, r_away = now.get(home, START_RATING), now.get(away, START_RATING)
                change = k * (result - 1 / (1 + 10 ** ((r_away - r_home - edge) / 400)))
                now[home], now[away] = r_home + change, r_away - change
                for team in (home, away):
                    seasons[season, team] = (seasons.get((season, team), (0, 0.0))[0] + 1, now[team])
        yield pd.DataFrame([(s, t, n, end, now[t]) for (s, t), (n, end) in seasons.items()],
                           columns=["season", "team", "games", "elo_end", "rating"])
    return run


def day_blocks(counts: list[tuple], most: int) -> list[tuple]:
    """First and last day of each block of consecutive days."""
    blocks, held = [], 0
    for day, n in counts:
        if blocks and held + n <= most:
            blocks[-1] = (blocks[-1][0], day)
            held += n
        else:
            blocks.append((day, day))
            held = n
    return blocks


def replay_games(spark: SparkSession, played: DataFrame, k: float = K_FACTOR, home_edge: float = HOME_EDGE,
                 block_games: int = BLOCK_GAMES) -> DataFrame:
    """End-of-season Elo per team from current played games."""
    games = played.select(
        "game_id", "start_date", "season", "home_team", "away_team",
        F.coalesce(F.to_date("start_date"), F.lit("0001-01-01").cast("date")).alias("day"),
        F.when(F.col("neutral_site"), 0.0).otherwise(home_edge).alias("edge"),
        F.when(F.col("home_points") > F.col("away_points"), 1.0)
         .when(F.col("home_points") < F.col("away_points"), 0.0).otherwise(0.5).alias("result"))
    games, folder = stage(spark, games, fresh_dir(spark, "elo"))
    counts = [tuple(r) for r in games.groupBy("day").count().orderBy("day").collect()]
    ratings: dict[str, float] = {}
    ends: dict[tuple, tuple] = {}
    for first, last in day_blocks(counts, block_games):
        block = games.where(F.col("day").between(first, last)).coalesce(1).sortWithinPartitions("start_date", "game_id")
        for row in block.mapInPandas(_replay(ratings, k), "season bigint, team string, games bigint, elo_end double, rating double").collect():
            before = ends.get((row["season"], row["team"]), (0, 0.0))[0]
            ends[row["season"], row["team"]] = (before + row["games"], row["elo_end"])
            ratings[row["team"]] = row["rating"]
    drop_stage(spark, folder)
    return spark.createDataFrame([(*key, *end) for key, end in ends.items()],
                                 "season bigint, team string, games bigint, elo_end double")


def elo_replay(spark: SparkSession, root: str, k: float = K_FACTOR, home_edge: float = HOME_EDGE) -> DataFrame:
    """End-of-season Elo per team, carried across seasons."""
    return replay_games(spark, current_played_games(read_table(spark, root, "games")), k, home_edge)
