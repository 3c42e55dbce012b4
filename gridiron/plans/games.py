"""Season results from the games table: records, standings, home edge,
scoring by quarter, head-to-head series, Elo accuracy and power ratings.

All jobs start from the current played games (latest landing per game,
completed, both scores known).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.games import current_played_games, team_sides
from gridiron.sources.tables import read_table


def played_games(spark: SparkSession, root: str) -> DataFrame:
    return current_played_games(read_table(spark, root, "games", ["game_id", "landed_at"]))


def _results(sides: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("points_for") > F.col("points_against"), 1)).alias("wins"),
        F.count(F.when(F.col("points_for") < F.col("points_against"), 1)).alias("losses"),
        F.count(F.when(F.col("points_for") == F.col("points_against"), 1)).alias("ties"),
    ]


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Won-lost record and points for and against per team and season."""
    sides = team_sides(played_games(spark, root))
    return sides.groupBy("season", "team").agg(
        *_results(sides),
        F.sum("points_for").alias("points_for"), F.sum("points_against").alias("points_against"))


# Largest final margin (points) of a one-score game: a touchdown and a
# two-point try.
ONE_SCORE_MARGIN = 8


def close_game_records(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: record in one-score games (final margin of 8
    points or fewer) beside the record in all other games."""
    sides = team_sides(played_games(spark, root))
    close = F.abs(F.col("points_for") - F.col("points_against")) <= ONE_SCORE_MARGIN
    won = F.col("points_for") > F.col("points_against")
    lost = F.col("points_for") < F.col("points_against")
    t = sides.groupBy("season", "team").agg(
        F.count(F.when(close, 1)).alias("close_games"),
        F.count(F.when(close & won, 1)).alias("close_wins"),
        F.count(F.when(close & lost, 1)).alias("close_losses"),
        F.count(F.when(~close, 1)).alias("other_games"),
        F.count(F.when(~close & won, 1)).alias("other_wins"))
    return t.select(
        "season", "team", "close_games", "close_wins", "close_losses",
        F.when(F.col("close_games") > 0,
               F.col("close_wins") / F.col("close_games")).alias("close_win_rate"),
        "other_games", "other_wins",
        F.when(F.col("other_games") > 0,
               F.col("other_wins") / F.col("other_games")).alias("other_win_rate"))


# Exponent of the points-based (Pythagorean) expected win share, as commonly
# fitted for college football.
PYTHAGOREAN_EXPONENT = 2.37


def pythagorean_expectation(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: record, points for and against, actual win share
    (a tie counts half), the win share expected from points
    (pf^e / (pf^e + pa^e)), expected wins and the difference ("luck")."""
    sides = team_sides(played_games(spark, root))
    t = sides.groupBy("season", "team").agg(
        *_results(sides),
        F.sum("points_for").alias("points_for"), F.sum("points_against").alias("points_against"))
    e = PYTHAGOREAN_EXPONENT
    pf, pa = F.pow(F.col("points_for"), e), F.pow(F.col("points_against"), e)
    expected = F.when(pf + pa > 0, pf / (pf + pa))
    share = (F.col("wins") + 0.5 * F.col("ties")) / F.col("games")
    return t.select(
        "season", "team", "games", "wins", "losses", "ties", "points_for", "points_against",
        share.alias("win_share"), expected.alias("expected_win_share"),
        (expected * F.col("games")).alias("expected_wins"), (share - expected).alias("luck"))


def home_road_splits(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: games, wins and mean scoring margin at home, on
    the road and at neutral sites (a neutral-site game counts only as
    neutral, whichever side is listed as home)."""
    sides = team_sides(played_games(spark, root))
    neutral = F.coalesce(F.col("neutral_site"), F.lit(False))
    venue = F.when(neutral, F.lit("neutral")).when(F.col("is_home"), F.lit("home")).otherwise(
        F.lit("road"))
    margin = F.col("points_for") - F.col("points_against")
    aggs = []
    for v in ("home", "road", "neutral"):
        here = F.col("_venue") == v
        aggs += [F.count(F.when(here, 1)).alias(f"{v}_games"),
                 F.count(F.when(here & (margin > 0), 1)).alias(f"{v}_wins"),
                 F.avg(F.when(here, margin)).alias(f"{v}_margin")]
    return sides.withColumn("_venue", venue).groupBy("season", "team").agg(*aggs)


def conference_standings(spark: SparkSession, root: str) -> DataFrame:
    """Conference wins, losses, win share and place per season and conference."""
    games = played_games(spark, root).where(
        (F.col("season_type") == "regular") & F.col("conference_game"))
    sides = team_sides(games).where(F.col("conference").isNotNull())
    table = sides.groupBy("season", "conference", "team").agg(
        F.count(F.when(F.col("points_for") > F.col("points_against"), 1)).alias("conf_wins"),
        F.count(F.when(F.col("points_for") < F.col("points_against"), 1)).alias("conf_losses"))
    decided = F.col("conf_wins") + F.col("conf_losses")
    table = table.withColumn("win_pct", F.when(decided > 0, F.col("conf_wins") / decided))
    w = Window.partitionBy("season", "conference").orderBy(F.col("win_pct").desc_nulls_last())
    return table.select("season", "conference", "team", "conf_wins", "conf_losses", "win_pct",
                        F.rank().over(w).cast("int").alias("place"))


def home_field_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Average home margin and home win share per season, neutral sites excluded."""
    games = played_games(spark, root).where(~F.col("neutral_site"))
    margin = F.col("home_points") - F.col("away_points")
    return games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(margin).alias("mean_home_margin"),
        F.avg((margin > 0).cast("int")).alias("home_win_share"))


def scoring_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Average points per quarter and overtime points per team and season."""
    sides = team_sides(played_games(spark, root)).where(F.col("line_scores").isNotNull())
    ls = F.col("line_scores")
    overtime = F.aggregate(F.slice(ls, 5, F.greatest(F.size(ls) - 4, F.lit(0))),
                           F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.avg(F.get(ls, q)).alias(f"avg_q{q + 1}") for q in range(4)],
        F.sum(overtime).cast("bigint").alias("overtime_points"))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """All-time series record of every pair of teams that met."""
    g = played_games(spark, root)
    a = F.least("home_team", "away_team")
    a_points = F.when(F.col("home_team") == a, F.col("home_points")).otherwise(F.col("away_points"))
    b_points = F.when(F.col("home_team") == a, F.col("away_points")).otherwise(F.col("home_points"))
    pairs = g.select(a.alias("team_a"), F.greatest("home_team", "away_team").alias("team_b"),
                     a_points.alias("pa"), b_points.alias("pb"), "season")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("pa") > F.col("pb"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("pa") < F.col("pb"), 1)).alias("team_b_wins"),
        F.count(F.when(F.col("pa") == F.col("pb"), 1)).alias("ties"),
        F.max("season").alias("last_season"))


def pregame_elo_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the side with the higher pregame Elo won, per season."""
    g = played_games(spark, root).where(
        F.col("home_pregame_elo").isNotNull() & F.col("away_pregame_elo").isNotNull()
        & (F.col("home_pregame_elo") != F.col("away_pregame_elo"))
        & (F.col("home_points") != F.col("away_points")))
    fav_won = ((F.col("home_pregame_elo") > F.col("away_pregame_elo"))
               == (F.col("home_points") > F.col("away_points")))
    return g.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(fav_won, 1)).alias("favourite_wins"),
        F.avg(fav_won.cast("int")).alias("accuracy"),
        F.avg(F.abs(F.col("home_pregame_elo") - F.col("away_pregame_elo"))).alias("mean_gap"))


# Ridge penalty on team ratings in the margin model (the home edge is unpenalised).
MARGIN_RIDGE = 0.01


def _solve_margin_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one season's normal equations from their aggregated sparse entries."""
    season = int(pdf["season"].iloc[0])
    teams = sorted(set(pdf.loc[pdf.kind == "tt", "i"]) | set(pdf.loc[pdf.kind == "tt", "j"]))
    idx = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    xtx = np.zeros((n + 1, n + 1))
    xty = np.zeros(n + 1)
    for kind, i, j, v in zip(pdf.kind, pdf.i, pdf.j, pdf.v):
        if kind == "tt":
            xtx[idx[i], idx[j]] += v
        elif kind == "th":
            xtx[idx[i], n] += v
            xtx[n, idx[i]] += v
        elif kind == "hh":
            xtx[n, n] += v
        elif kind == "ty":
            xty[idx[i]] += v
        elif kind == "hy":
            xty[n] += v
    xtx[:n, :n] += MARGIN_RIDGE * np.eye(n)
    if xtx[n, n] == 0:
        sol = np.append(np.linalg.solve(xtx[:n, :n], xty[:n]), 0.0)
    else:
        sol = np.linalg.solve(xtx, xty)
    games = pdf.loc[pdf.kind == "g"].set_index("i")["v"]
    return pd.DataFrame({
        "season": season, "team": teams, "rating": sol[:n],
        "games": [int(games.get(t, 0)) for t in teams], "home_edge": float(sol[n]),
    })


def margin_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Points-margin power ratings per team and season with a fitted home edge.

    Least squares with a small ridge on ratings.  Spark aggregates the
    normal equations (X'X and X'y) as sparse (team, team) entries - their
    number is bounded by the matchups of a season, not by game volume - and
    each season's small dense system is solved in its own task.
    """
    g = played_games(spark, root).select(
        "season", F.col("home_team").alias("h"), F.col("away_team").alias("a"),
        (F.col("home_points") - F.col("away_points")).cast("double").alias("m"),
        F.when(F.col("neutral_site"), 0.0).otherwise(1.0).alias("x"))
    none = F.lit(None).cast("string")

    def entry(kind: str, i, j, v) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), j.alias("j"),
                        v.cast("double").alias("v"))

    h, a, x, m = F.col("h"), F.col("a"), F.col("x"), F.col("m")
    entries = g.select("season", F.explode(F.array(
        entry("tt", h, h, F.lit(1.0)), entry("tt", a, a, F.lit(1.0)),
        entry("tt", h, a, F.lit(-1.0)), entry("tt", a, h, F.lit(-1.0)),
        entry("th", h, none, x), entry("th", a, none, -x), entry("hh", none, none, x),
        entry("ty", h, none, m), entry("ty", a, none, -m), entry("hy", none, none, x * m),
        entry("g", h, none, F.lit(1.0)), entry("g", a, none, F.lit(1.0)),
    )).alias("e")).select("season", "e.*")
    summed = entries.groupBy("season", "kind", "i", "j").agg(F.sum("v").alias("v"))
    return summed.groupBy("season").applyInPandas(
        _solve_margin_season,
        "season bigint, team string, rating double, games bigint, home_edge double")
