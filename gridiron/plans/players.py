"""Player statistics: play-level totals and explosive plays, parsed box-score
lines, season totals, box-versus-play reconciliation and usage leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.text import INTEGER_PATTERN, SLASH_PATTERN, parse_decimal, parse_whole
from gridiron.operators.landing import distinct_rows
from gridiron.plans.team_stats import EXPLOSIVE_PASS_YARDS, EXPLOSIVE_RUSH_YARDS
from gridiron.sources.tables import read_table

BOX_YARD_CATEGORIES = ("passing", "rushing", "receiving")

# Columns in which only exact repeats are equal.
PLAY_STATS_KEY = ("play_id", "stat_type")
GAME_STATS_KEY = ("game_id", "team_id", "category", "stat_type", "athlete_id", "athlete_name")
USAGE_KEY = ("season", "player_id", "exclude_garbage_time")


def player_season_play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete, season and stat type: plays credited, yards and games."""
    stats = distinct_rows(read_table(spark, root, "player_play_stats"), PLAY_STATS_KEY).where(
        F.col("athlete_id").isNotNull())
    return stats.groupBy("season", "athlete_id", "stat_type").agg(
        F.min("athlete_name").alias("athlete_name"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("stat").alias("yards"),
        F.countDistinct("game_id").alias("games"))


def player_explosive_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per season and athlete, from player-play stats: credited runs and
    catches with known yards, explosive ones (runs of 10+ yards, catches of
    20+, the team thresholds) and their rates.  Exact repeats count once;
    team rows (no athlete id) are left out."""
    stats = distinct_rows(read_table(spark, root, "player_play_stats"), PLAY_STATS_KEY).where(
        F.col("athlete_id").isNotNull() & F.col("stat").isNotNull()
        & F.col("stat_type").isin("Rush", "Reception"))
    rush = F.col("stat_type") == "Rush"
    t = stats.groupBy("season", "athlete_id").agg(
        F.min("athlete_name").alias("athlete_name"),
        F.min("team").alias("team"),
        F.count(F.when(rush, 1)).alias("rushes"),
        F.count(F.when(rush & (F.col("stat") >= EXPLOSIVE_RUSH_YARDS), 1)).alias("explosive_rushes"),
        F.count(F.when(~rush, 1)).alias("receptions"),
        F.count(F.when(~rush & (F.col("stat") >= EXPLOSIVE_PASS_YARDS), 1)).alias("explosive_receptions"))
    return t.select(
        "season", "athlete_id", "athlete_name", "team", "rushes", "explosive_rushes",
        F.when(F.col("rushes") > 0,
               F.col("explosive_rushes") / F.col("rushes")).alias("explosive_rush_rate"),
        "receptions", "explosive_receptions",
        F.when(F.col("receptions") > 0,
               F.col("explosive_receptions") / F.col("receptions")).alias("explosive_reception_rate"))


def parse_stat_text(stats: DataFrame) -> DataFrame:
    """Adds value, made and attempted parsed from the stat text.

    'a/b' gives made a, attempted b and value a; a decimal number gives the
    value alone; anything else (null, empty, '--') gives nulls.
    """
    t = F.trim(F.col("stat"))
    slash = t.rlike(SLASH_PATTERN)
    made = F.when(slash, F.regexp_extract(t, SLASH_PATTERN, 1).try_cast("bigint"))
    attempted = F.when(slash, F.regexp_extract(t, SLASH_PATTERN, 2).try_cast("bigint"))
    value = F.when(slash, made.cast("double")).otherwise(parse_decimal(t))
    return stats.withColumns({"value": value, "made": made, "attempted": attempted})


def parse_player_game_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-score stat text parsed into numbers, one row per stat line."""
    stats = read_table(spark, root, "player_game_stats", ["stat"])
    return parse_stat_text(stats).select(
        "game_id", "team_id", "athlete_id", "athlete_name", "category", "stat_type",
        "value", "made", "attempted")


def _box_lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "player_game_stats"), GAME_STATS_KEY).where(
        F.col("athlete_id").isNotNull())


def player_season_box_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season passing, rushing and receiving yards and touchdowns of every
    athlete with a box-score line; 0 where there are none."""
    lines = _box_lines(spark, root)
    n = parse_whole("stat")
    in_cats = F.col("category").isin(*BOX_YARD_CATEGORIES)
    yards = {c: F.sum(F.when((F.col("category") == c) & (F.col("stat_type") == "YDS"), n))
             for c in BOX_YARD_CATEGORIES}
    tds = F.sum(F.when(in_cats & (F.col("stat_type") == "TD"), n))
    return lines.groupBy("season", "athlete_id").agg(
        *[F.coalesce(v, F.lit(0)).cast("bigint").alias(f"{c}_yards") for c, v in yards.items()],
        F.coalesce(tds, F.lit(0)).cast("bigint").alias("touchdowns"),
        F.countDistinct("game_id").alias("games"))


def rushing_yards_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per game and athlete: box-score rushing yards against summed rushing plays."""
    box = _box_lines(spark, root).where(
        (F.col("category") == "rushing") & (F.col("stat_type") == "YDS")
        & F.trim(F.col("stat")).rlike(INTEGER_PATTERN))
    box_yards = box.groupBy("game_id", "athlete_id").agg(
        F.sum(parse_whole("stat")).cast("bigint").alias("box_yards"))
    plays = distinct_rows(read_table(spark, root, "player_play_stats"), PLAY_STATS_KEY).where(
        F.col("athlete_id").isNotNull() & (F.col("stat_type") == "Rush"))
    play_yards = plays.groupBy("game_id", "athlete_id").agg(
        F.sum("stat").cast("bigint").alias("play_yards"),
        F.count(F.lit(1)).alias("_rush_rows"))
    j = box_yards.join(play_yards, ["game_id", "athlete_id"], "full")
    return j.select("game_id", "athlete_id", "box_yards", "play_yards",
                    (F.col("box_yards") - F.col("play_yards")).alias("difference"))


def _usage(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "player_usage", ["usage"]), USAGE_KEY)


def usage_leaders(spark: SparkSession, root: str, k: int = 5,
                  exclude_garbage_time: bool = False) -> DataFrame:
    """The ``k`` most used players of each team and season by overall usage.

    ``row_number() <= k`` lets Spark keep only the top rows of each group
    before the shuffle (a partial group limit), so a team of any size ships
    at most ``k`` rows per task.
    """
    u = _usage(spark, root).where(
        (F.col("exclude_garbage_time") == F.lit(bool(exclude_garbage_time)))
        & F.col("usage.overall").isNotNull())
    w = Window.partitionBy("season", "team").orderBy(F.col("usage.overall").desc(),
                                                     F.col("player_id").asc())
    ranked = u.withColumn("usage_rank", F.row_number().over(w)).where(F.col("usage_rank") <= k)
    return ranked.select("season", "team", F.col("usage_rank").cast("int"), "player_id", "name",
                         "position", F.col("usage.overall").alias("overall"))


def usage_garbage_time_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change in overall usage when garbage time is excluded, per player and season.

    Both variants of a player meet in one grouped aggregate (no join).
    """
    u = _usage(spark, root)
    plain = ~F.col("exclude_garbage_time")
    both = u.groupBy("season", "player_id").agg(
        F.max(F.when(plain, F.col("team"))).alias("team"),
        F.max(F.when(plain, F.col("position"))).alias("position"),
        F.max(F.when(plain, F.col("usage.overall"))).alias("overall_all"),
        F.max(F.when(~plain, F.col("usage.overall"))).alias("overall_competitive"))
    return both.where(F.col("overall_all").isNotNull() & F.col("overall_competitive").isNotNull()) \
        .withColumn("delta", F.col("overall_competitive") - F.col("overall_all"))


# Box-score lines that count as touching the ball: rushing carries and receptions.
TOUCH_LINES = {"carries": ("rushing", "CAR"), "receptions": ("receiving", "REC")}


def player_usage_vs_box(spark: SparkSession, root: str) -> DataFrame:
    """Usage share against box-score touches per player, team and season.

    Touches are rushing carries plus receptions summed over the player's
    box-score lines for the team; the touch share is the player's part of all
    touches credited to the team's athletes that season.  Usage is the
    full-game variant (garbage time included).  Team totals are a grouped
    aggregate joined back on (season, team), so no task holds a whole team's
    lines, and every side is partially aggregated before it is shuffled.
    """
    n = parse_whole("stat")
    wanted = F.lit(False)
    sums = []
    for name, (category, stat_type) in TOUCH_LINES.items():
        hit = (F.col("category") == category) & (F.col("stat_type") == stat_type)
        wanted = wanted | hit
        sums.append(F.coalesce(F.sum(F.when(hit, n)), F.lit(0)).cast("bigint").alias(name))
    per_player = (_box_lines(spark, root).where(wanted)
                  .groupBy("season", "team", F.col("athlete_id").alias("player_id"))
                  .agg(*sums, F.countDistinct("game_id").alias("games"))
                  .withColumn("touches", F.col("carries") + F.col("receptions")))
    team = per_player.groupBy("season", "team").agg(F.sum("touches").alias("team_touches"))
    usage = (_usage(spark, root).where(~F.col("exclude_garbage_time"))
             .groupBy("season", "player_id").agg(
                 F.max("name").alias("name"), F.max("position").alias("position"),
                 F.max("usage.overall").alias("overall_usage"),
                 F.max("usage.rush").alias("rush_usage"),
                 F.max("usage.pass").alias("pass_usage")))
    return (per_player.join(team, ["season", "team"]).join(usage, ["season", "player_id"])
            .select("season", "team", "player_id", "name", "position", "overall_usage",
                    "rush_usage", "pass_usage", "carries", "receptions", "touches",
                    "team_touches",
                    F.try_divide(F.col("touches").cast("double"), F.col("team_touches"))
                    .alias("touch_share"),
                    "games"))


def returning_production(spark: SparkSession, root: str) -> DataFrame:
    """Share of a team's usage in the season before that came from players who are back.

    Each usage row counts towards its own season and, with its usage, towards
    the next one; a player with both in a season is back.  That takes one scan
    and no join.
    """
    fields = ("overall", "pass", "rush")
    usage = _usage(spark, root).where(~F.col("exclude_garbage_time"))
    none = [F.lit(None).cast("double").alias(f) for f in fields]
    before = [F.col(f"usage.{f}").alias(f) for f in fields]
    seasons = F.array(F.struct(F.col("season"), F.lit(True).alias("here"), *none),
                      F.struct((F.col("season") + 1).alias("season"), F.lit(False).alias("here"), *before))
    players = usage.select("team", "player_id", F.inline(seasons)).groupBy("season", "team", "player_id").agg(
        F.max("here").alias("here"), F.min("here").alias("only_here"), *[F.sum(f).alias(f) for f in fields])
    back = F.col("here") & ~F.col("only_here")

    def share(field: str) -> F.Column:
        total = F.sum(field)
        return F.when(total != 0, F.coalesce(F.sum(F.when(back, F.col(field))), F.lit(0.0)) / total)

    teams = players.groupBy("season", "team").agg(
        F.count(F.when(~F.col("only_here"), 1)).alias("players_before"), F.count(F.when(back, 1)).alias("players_back"),
        F.max("here").alias("plays_on"), *[share(f).alias(f"returning_{name}")
                                           for f, name in zip(fields, ("usage", "pass", "rush"))])
    return teams.where("plays_on and players_before > 0").drop("plays_on")
