"""What was known before kick-off, and forecasts made from it.

* pregame_matchup_features: both teams' season-to-date efficiency per game.
* pregame_margin_model: expected home margin of the latest season's games.
* season_win_forecast: expected wins and the chance of a target number of wins.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators import plays as P
from gridiron.operators.games import is_played
from gridiron.operators.landing import latest_landing
from gridiron.plans.betting import game_line, provider_lines
from gridiron.plans.elo import HOME_EDGE, START_RATING, replay_games
from gridiron.sources.tables import read_table


def _current_games(spark: SparkSession, root: str) -> DataFrame:
    return latest_landing(read_table(spark, root, "games", ["game_id", "landed_at"]), "game_id")


# ---------------------------------------------------------------- matchup features

OWN_TOTALS = ("plays", "successes", "ppa")
FACED_TOTALS = ("plays_faced", "successes_allowed", "ppa_allowed")
EXACT = "decimal(38,18)"


def efficiency_changes(plays: DataFrame) -> DataFrame:
    """How each landing changed what is known of a team: totals per (season,
    team, game, time of landing).

    A landing adds its labelled play and takes back the version it replaces, so
    the sum of all changes before a moment covers the versions current then.
    A repeated landing adds and takes back the same and changes nothing.
    """
    labelled = P.label_flags(plays)
    versions = labelled.select(
        "play_id", "game_id", "season", "offense", "defense", "landed_at", "counted", "success",
        F.when(F.col("counted") & (F.col("success") == 1), F.col("ppa")).otherwise(0.0).cast(EXACT).alias("value"))
    replaced = F.lead("landed_at").over(Window.partitionBy("play_id").orderBy("landed_at"))
    moments = versions.withColumn("replaced_at", replaced).where("counted").select(
        "game_id", "season", "offense", "defense", "success", "value", F.inline(F.array(
            F.struct(F.col("landed_at").alias("at"), F.lit(1).alias("sign")),
            F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign"))))).where("at is not null")
    totals = (F.col("sign"), F.col("sign") * F.col("success"),
              F.when(F.col("sign") > 0, F.col("value")).otherwise(-F.col("value")))
    nothing = (F.lit(0), F.lit(0), F.lit(0).cast(EXACT))

    def side(team: str, own: tuple, faced: tuple) -> Column:
        return F.struct(F.col(team).alias("team"), *[c.alias(n) for c, n in zip(own + faced, OWN_TOTALS + FACED_TOTALS)])

    sides = moments.select("season", "game_id", "at", F.inline(F.array(
        side("offense", totals, nothing), side("defense", nothing, totals))))
    return sides.groupBy("season", "team", "game_id", "at").agg(
        *[F.sum(n).alias(n) for n in OWN_TOTALS + FACED_TOTALS])


def matchup_features(games: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per current game with both teams' efficiency known at its start.

    Games are laid between the changes of their two teams, in time order; a
    running sum up to the game, less the part that belongs to the game itself,
    is what was known.  No game is paired with plays.
    """
    asked = games.select(
        "season", "game_id", "home_team", "away_team", F.col("start_date").alias("at"), F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.lit(True).alias("home")),
            F.struct(F.col("away_team").alias("team"), F.lit(False).alias("home")))))
    line = efficiency_changes(plays).unionByName(asked, allowMissingColumns=True)
    # A landing at the very moment of the start comes after the game's row.
    order = ["at", F.col("home").isNull()]
    team = Window.partitionBy("season", "team").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own_game = Window.partitionBy("season", "team", "game_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = line.select(
        "season", "game_id", "home_team", "away_team", "home",
        *[(F.coalesce(F.sum(n).over(team), F.lit(0)) - F.coalesce(F.sum(n).over(own_game), F.lit(0))).alias(n)
          for n in OWN_TOTALS + FACED_TOTALS]).where("home is not null")

    def of(home: bool, value: Column) -> Column:
        return F.max(F.when(F.col("home") == home, value))

    columns = []
    for prefix, home in (("home", True), ("away", False)):
        for (n, s, v), (plays_name, success, isoppp) in (
                (OWN_TOTALS, ("plays", "success", "isoppp")),
                (FACED_TOTALS, ("plays_faced", "success_allowed", "isoppp_allowed"))):
            columns += [
                of(home, F.col(n)).cast("bigint").alias(f"{prefix}_{plays_name}"),
                of(home, F.when(F.col(n) > 0, F.col(s) / F.col(n))).alias(f"{prefix}_{success}"),
                of(home, F.when(F.col(s) > 0, F.col(v).cast("double") / F.col(s))).alias(f"{prefix}_{isoppp}")]
    return known.groupBy("game_id", "season", "home_team", "away_team").agg(*columns)


def pregame_matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """Both teams' season-to-date efficiency as known at each game's start."""
    return matchup_features(_current_games(spark, root), read_table(spark, root, "plays"))


# ---------------------------------------------------------------- expected margin

# A team's mean margin counts as if it had also played this many even games.
EVEN_GAMES = 4
MARGIN_FEATURES = ("line", "has_line", "elo", "form", "elo_without_line", "form_without_line", "at_home")


def margin_rows(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Per current game what was known before its start, and its home margin if played."""
    margin = F.when(is_played(), (F.col("home_points") - F.col("away_points")).cast("double"))
    sides = games.select("game_id", "season", F.unix_micros(F.col("start_date").cast("timestamp")).alias("at"), F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), margin.alias("won_by"), F.lit(1).alias("sign")),
        F.struct(F.col("away_team").alias("team"), (-margin).alias("won_by"), F.lit(-1).alias("sign")))))
    earlier = Window.partitionBy("season", "team").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    form = F.coalesce(F.sum("won_by").over(earlier), F.lit(0.0)) / (F.count("won_by").over(earlier) + EVEN_GAMES)
    forms = sides.select("game_id", (form * F.col("sign")).alias("form")).groupBy("game_id").agg(F.sum("form").alias("form"))
    spread = game_line(provider_lines(lines), "spread")
    elo = F.coalesce((F.col("home_pregame_elo") - F.col("away_pregame_elo")).cast("double"), F.lit(0.0))
    missing = F.col("spread").isNull().cast("double")
    return games.join(forms, "game_id").join(spread, "game_id", "left").select(
        "game_id", "season", margin.alias("margin"),
        F.coalesce(-F.col("spread").cast("double"), F.lit(0.0)).alias("line"), (1 - missing).alias("has_line"),
        elo.alias("elo"), "form", (elo * missing).alias("elo_without_line"),
        (F.col("form") * missing).alias("form_without_line"),
        F.when(F.col("neutral_site"), 0.0).otherwise(1.0).alias("at_home"))


def predict_margins(rows: DataFrame) -> DataFrame:
    """Expected home margin of the last played season's games, by a linear
    model of the played games of earlier seasons; no rows without any."""
    last = rows.where("margin is not null").agg(F.max("season")).first()[0]
    test = rows.where(F.col("season") == F.lit(last))
    train = rows.where((F.col("season") < F.lit(last)) & F.col("margin").isNotNull())
    if train.isEmpty():
        return test.select("game_id", F.lit(0.0).alias("predicted_margin")).where(F.lit(False))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(MARGIN_FEATURES), outputCol="features"),
        LinearRegression(labelCol="margin", predictionCol="predicted_margin", regParam=0.1),
    ]).fit(train)
    return model.transform(test).select("game_id", "predicted_margin")


def pregame_margin_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected home margin of every game of the latest season with results."""
    return predict_margins(margin_rows(_current_games(spark, root), read_table(spark, root, "betting_lines", ["lines"])))


# ---------------------------------------------------------------- season forecast

def chance_of_target(wins: Column, chances: Column, target: int) -> Column:
    """Probability of at least ``target`` wins, from ``wins`` and independent games.

    The state is the chance of each number of wins from 0 to ``target``; the last
    one holds all that reach it.
    """
    top = max(target, 0)
    start = F.transform(F.sequence(F.lit(0), F.lit(top)),
                        lambda i: F.when(i == F.least(wins, F.lit(top)), 1.0).otherwise(0.0))

    def play(state: Column, p: Column) -> Column:
        return F.transform(state, lambda x, i: F.when(i == top, x).otherwise(x * (1 - p))
                           + F.when(i > 0, F.get(state, i - 1) * p).otherwise(0.0))

    return F.aggregate(chances, start, play, lambda state: F.least(F.element_at(state, -1), F.lit(1.0)))


def forecast_wins(spark: SparkSession, games: DataFrame, season: int, week: int, target: int) -> DataFrame:
    """Forecast of one regular season from current ``games`` up to ``week``."""
    this = (F.col("season") == season) & (F.col("season_type") == "regular")
    past = games.where(is_played() & ((F.col("season") < season) | (this & (F.col("week") <= week))))
    ratings = replay_games(spark, past).groupBy("team").agg(F.max_by("elo_end", "season").alias("rating"))
    left = games.where(this & (F.col("week") > week))
    for side in ("home", "away"):
        left = left.join(ratings.select(F.col("team").alias(f"{side}_team"), F.col("rating").alias(f"{side}_rating")),
                         f"{side}_team", "left")
    edge = F.when(F.col("neutral_site"), 0.0).otherwise(HOME_EDGE)
    gap = (F.coalesce("away_rating", F.lit(START_RATING)) - F.coalesce("home_rating", F.lit(START_RATING)) - edge)
    home = 1 / (1 + F.pow(F.lit(10.0), gap / 400))

    def sides(home_value: Column, away_value: Column, name: str) -> Column:
        return F.inline(F.array(F.struct(F.col("home_team").alias("team"), home_value.alias(name)),
                                F.struct(F.col("away_team").alias("team"), away_value.alias(name))))

    points = F.col("home_points") - F.col("away_points")
    won = past.where(this).select(sides((points > 0).cast("int"), (points < 0).cast("int"), "won"))
    to_play = left.select(sides(home, 1 - home, "chance"))
    teams = won.unionByName(to_play, allowMissingColumns=True).groupBy("team").agg(
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins"),
        F.array_sort(F.collect_list("chance")).alias("chances"))
    total = F.aggregate("chances", F.lit(0.0), lambda a, p: a + p)
    return teams.select(
        F.lit(season).cast("bigint").alias("season"), "team", "wins", F.size("chances").cast("bigint").alias("remaining"),
        (F.col("wins") + total).alias("expected_wins"),
        chance_of_target(F.col("wins"), F.col("chances"), target).alias("target_chance"))


def season_win_forecast(spark: SparkSession, root: str, season: int | None = None, week: int = 8,
                        target: int = 6) -> DataFrame:
    """Expected regular-season wins per team and the chance of ``target`` wins,
    from the results up to ``week`` of ``season`` (the latest one by default)."""
    games = _current_games(spark, root)
    if season is None:
        season = read_table(spark, root, "games").agg(F.max("season")).first()[0]
    return forecast_wins(spark, games, season, week, target)
