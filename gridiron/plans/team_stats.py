"""Team season statistics: turnovers, explosive plays, scoring opportunities,
field position, defensive havoc, fourth-down decisions, pace, strength of
schedule and conference strength.

Play-based jobs read the current version of each play (latest landing);
strength of schedule reads the current played games and the margin ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.games import team_sides
from gridiron.plans.drives import (DRIVE_POINTS, OFFENSE_TOUCHDOWN_TYPES, RETURN_PLAY_TYPES,
                                   SNAP_PLAY_TYPES, current_plays, drive_rows)
from gridiron.plans.games import margin_ratings, played_games

# Play types on which the offense gives the ball away: interceptions, then
# fumbles recovered by the defense.
INTERCEPTION_TYPES = ("Pass Interception Return", "Interception Return Touchdown",
                      "Pass Interception")
FUMBLE_LOST_TYPES = ("Fumble Recovery (Opponent)", "Fumble Return Touchdown")
# Designed runs.
RUSH_TYPES = ("Rush", "Rushing Touchdown")
# Dropbacks: completions, incompletions, sacks and interceptions.
PASS_TYPES = ("Pass Reception", "Pass Incompletion", "Passing Touchdown", "Pass", "Sack",
              "Pass Interception Return", "Interception Return Touchdown", "Pass Interception")
# Yards gained at or above which a run or a dropback is explosive.
EXPLOSIVE_RUSH_YARDS = 10
EXPLOSIVE_PASS_YARDS = 20
# Fumbles the defense forced, whichever side recovered.
FUMBLE_TYPES = ("Fumble Recovery (Opponent)", "Fumble Return Touchdown", "Fumble Recovery (Own)")
# Fourth-down alternatives to a snap: punts and field goal attempts.
PUNT_TYPES = ("Punt", "Blocked Punt")
FIELD_GOAL_TYPES = ("Field Goal Good", "Field Goal Missed")
# Yards to gain at or below which a fourth down is short.
SHORT_YARDAGE = 2
# A drive is a scoring opportunity once one of its plays starts at or inside
# this many yards from the opponent's goal line.
OPPORTUNITY_YARDS = 40


def _both_sides(df: DataFrame, *keep: str) -> DataFrame:
    """Two rows per play, one for the offense and one for the defense, as
    (``team``, ``side``) - a narrow ``inline`` ahead of the aggregate, so
    map-side partial aggregation still sees every play once per side."""
    side = [F.struct(F.col(c).alias("team"), F.lit(c).alias("side")) for c in ("offense", "defense")]
    return df.select(*keep, F.inline(F.array(*side)))


def turnover_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: games with plays, interceptions thrown, fumbles
    lost, takeaways and the turnover margin (takeaways minus giveaways),
    also per game.

    Plays are first reduced to one row per (season, team, game) - a team
    holding a large share of all plays is still only a few rows per game
    and task - then to one row per team and season.
    """
    p = current_plays(spark, root)
    intercepted = F.col("play_type").isin(*INTERCEPTION_TYPES).cast("int")
    fumbled = F.col("play_type").isin(*FUMBLE_LOST_TYPES).cast("int")
    sides = _both_sides(p.select("season", "game_id", "offense", "defense",
                                 intercepted.alias("ints"), fumbled.alias("fumbles")),
                        "season", "game_id", "ints", "fumbles")
    offense = F.col("side") == "offense"
    per_game = sides.groupBy("season", "team", "game_id").agg(
        F.sum(F.when(offense, F.col("ints")).otherwise(0)).alias("ints"),
        F.sum(F.when(offense, F.col("fumbles")).otherwise(0)).alias("fumbles"),
        F.sum(F.when(~offense, F.col("ints") + F.col("fumbles")).otherwise(0)).alias("takeaways"))
    t = per_game.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("ints").alias("interceptions_thrown"),
        F.sum("fumbles").alias("fumbles_lost"),
        F.sum("takeaways").alias("takeaways"))
    giveaways = F.col("interceptions_thrown") + F.col("fumbles_lost")
    return t.select("season", "team", "games", "interceptions_thrown", "fumbles_lost",
                    giveaways.alias("giveaways"), "takeaways",
                    (F.col("takeaways") - giveaways).alias("margin"),
                    ((F.col("takeaways") - giveaways) / F.col("games")).alias("margin_per_game"))


def explosive_play_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per season, team and side (offense, or defense for what it allowed):
    runs and dropbacks with a known gain, how many were explosive (runs of
    10+ yards, dropbacks of 20+; never a return by the defense) and the rates.  One aggregate over both
    sides of every play."""
    p = current_plays(spark, root).where(F.col("yards_gained").isNotNull())
    rush = F.col("play_type").isin(*RUSH_TYPES)
    dropback = F.col("play_type").isin(*PASS_TYPES)
    p = p.where(rush | dropback).select(
        "season", "offense", "defense", rush.alias("rush"),
        (rush & (F.col("yards_gained") >= EXPLOSIVE_RUSH_YARDS)).alias("big_rush"),
        (~rush & ~F.col("play_type").isin(*RETURN_PLAY_TYPES)
         & (F.col("yards_gained") >= EXPLOSIVE_PASS_YARDS)).alias("big_pass"))
    t = _both_sides(p, "season", "rush", "big_rush", "big_pass").groupBy(
        "season", "team", "side").agg(
        F.count(F.when(F.col("rush"), 1)).alias("rushes"),
        F.count(F.when(F.col("big_rush"), 1)).alias("explosive_rushes"),
        F.count(F.when(~F.col("rush"), 1)).alias("dropbacks"),
        F.count(F.when(F.col("big_pass"), 1)).alias("explosive_passes"))

    def rate(n: str, d: str) -> F.Column:
        return F.when(F.col(d) > 0, F.col(n) / F.col(d))

    return t.select(
        "season", "team", "side", "rushes", "explosive_rushes",
        rate("explosive_rushes", "rushes").alias("explosive_rush_rate"),
        "dropbacks", "explosive_passes",
        rate("explosive_passes", "dropbacks").alias("explosive_pass_rate"),
        ((F.col("explosive_rushes") + F.col("explosive_passes"))
         / (F.col("rushes") + F.col("dropbacks"))).alias("explosive_rate"))


def scoring_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Per offense and season: drives, scoring opportunities (drives with a
    play starting at or inside the opponent's 40), points from them (7 for a
    touchdown, 3 for a field goal) and points per opportunity."""
    d = drive_rows(spark, root).select("season", "offense", "result", "closest_yards_to_goal")
    points = F.lit(0)
    for result, pts in DRIVE_POINTS.items():
        points = F.when(F.col("result") == result, F.lit(pts)).otherwise(points)
    chance = F.col("closest_yards_to_goal") <= OPPORTUNITY_YARDS
    t = d.groupBy("season", F.col("offense").alias("team")).agg(
        F.count(F.lit(1)).alias("drives"),
        F.count(F.when(chance, 1)).alias("opportunities"),
        F.coalesce(F.sum(F.when(chance, points)), F.lit(0)).alias("opportunity_points"))
    return t.withColumn(
        "points_per_opportunity",
        F.when(F.col("opportunities") > 0, F.col("opportunity_points") / F.col("opportunities")))


def field_position_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: its drives and their mean starting yards to the
    goal line, the same for its opponents' drives against it, and the margin
    (opponents' mean start minus its own; positive = a shorter field).

    Drive rows carry both teams of their first play, so one aggregate over
    the drives gives both sides.
    """
    d = drive_rows(spark, root).where(F.col("start_yards_to_goal").isNotNull()).select(
        "season", "offense", "defense", "start_yards_to_goal")
    t = _both_sides(d, "season", "start_yards_to_goal").groupBy("season", "team").agg(
        F.count(F.when(F.col("side") == "offense", 1)).alias("drives"),
        F.avg(F.when(F.col("side") == "offense", F.col("start_yards_to_goal"))).alias("start"),
        F.count(F.when(F.col("side") == "defense", 1)).alias("opponent_drives"),
        F.avg(F.when(F.col("side") == "defense", F.col("start_yards_to_goal"))).alias("opponent_start"))
    return t.withColumn("margin", F.col("opponent_start") - F.col("start"))


def defensive_havoc(spark: SparkSession, root: str) -> DataFrame:
    """Per season and defense, from the snaps it faced: sacks,
    interceptions, forced fumbles, run stops behind the line (runs with a
    loss), havoc plays (any of these) and the havoc rate."""
    p = current_plays(spark, root).where(F.col("play_type").isin(*SNAP_PLAY_TYPES))
    sack = F.col("play_type") == "Sack"
    pick = F.col("play_type").isin(*INTERCEPTION_TYPES)
    fumble = F.col("play_type").isin(*FUMBLE_TYPES)
    stop = F.col("play_type").isin(*RUSH_TYPES) & (F.col("yards_gained") < 0)
    t = p.groupBy("season", F.col("defense").alias("team")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(sack, 1)).alias("sacks"),
        F.count(F.when(pick, 1)).alias("interceptions"),
        F.count(F.when(fumble, 1)).alias("forced_fumbles"),
        F.count(F.when(stop, 1)).alias("run_stops_for_loss"),
        F.count(F.when(sack | pick | fumble | stop, 1)).alias("havoc_plays"))
    return t.withColumn("havoc_rate", F.col("havoc_plays") / F.col("plays"))


def fourth_down_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per season and offense, on fourth down: snaps (attempts to convert),
    punts and field goal attempts, the share of snaps, how many snaps
    converted (an offensive touchdown, or the line to gain reached without a
    turnover) and the same share on short fourth downs (2 yards or fewer)."""
    t = F.col("play_type")
    p = current_plays(spark, root).where(
        (F.col("down") == 4) & t.isin(*SNAP_PLAY_TYPES, *PUNT_TYPES, *FIELD_GOAL_TYPES))
    go = t.isin(*SNAP_PLAY_TYPES)
    turnover = t.isin(*INTERCEPTION_TYPES, *FUMBLE_LOST_TYPES)
    converted = go & (t.isin(*OFFENSE_TOUCHDOWN_TYPES)
                      | (~turnover & (F.col("yards_gained") >= F.col("distance"))))
    short = F.col("distance") <= SHORT_YARDAGE
    a = p.groupBy("season", F.col("offense").alias("team")).agg(
        F.count(F.lit(1)).alias("fourth_downs"),
        F.count(F.when(go, 1)).alias("go_attempts"),
        F.count(F.when(t.isin(*PUNT_TYPES), 1)).alias("punts"),
        F.count(F.when(t.isin(*FIELD_GOAL_TYPES), 1)).alias("field_goal_attempts"),
        F.count(F.when(converted, 1)).alias("conversions"),
        F.count(F.when(short, 1)).alias("short_fourth_downs"),
        F.count(F.when(short & go, 1)).alias("short_go_attempts"))
    return a.select(
        "season", "team", "fourth_downs", "go_attempts", "punts", "field_goal_attempts",
        (F.col("go_attempts") / F.col("fourth_downs")).alias("go_rate"), "conversions",
        F.when(F.col("go_attempts") > 0,
               F.col("conversions") / F.col("go_attempts")).alias("conversion_rate"),
        "short_fourth_downs",
        F.when(F.col("short_fourth_downs") > 0,
               F.col("short_go_attempts") / F.col("short_fourth_downs")).alias("short_go_rate"))


def offensive_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per season and offense: games with snaps, snaps from scrimmage, snaps
    per game and the most snaps in one game.  Snaps are first counted per
    game (a few rows per game and task after partial aggregation), then per
    team."""
    p = current_plays(spark, root).where(F.col("play_type").isin(*SNAP_PLAY_TYPES))
    per_game = p.groupBy("season", F.col("offense").alias("team"), "game_id").agg(
        F.count(F.lit(1)).alias("snaps"))
    t = per_game.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"), F.sum("snaps").alias("snaps"),
        F.max("snaps").alias("most_snaps"))
    return t.select("season", "team", "games", "snaps",
                    (F.col("snaps") / F.col("games")).alias("snaps_per_game"), "most_snaps")


def strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: games played, its margin rating, the mean margin
    rating of the opponents it played (a repeat meeting counts twice) and the
    schedule's rank in the season (1 = hardest).

    Each game gives two side rows, so after one join of the sides with the
    ratings on the opponent, a team's own rating is the opponent rating on
    the rows where it is the opponent: one join and one aggregate, and the
    ratings are computed once.  The ratings hold one row per team and season
    - bounded by the number of teams, not by game volume - so adaptive
    execution broadcasts them once their stage has run.  The rank window sees
    one row per team.
    """
    ratings = margin_ratings(spark, root).select(
        "season", F.col("team").alias("opponent"), F.col("rating").alias("opponent_rating"))
    sides = team_sides(played_games(spark, root)).select("season", "team", "opponent")
    rated = sides.join(ratings, ["season", "opponent"])
    roles = rated.select("season", "opponent_rating", F.inline(F.array(
        F.struct(F.col("team").alias("key"), F.lit(True).alias("schedule")),
        F.struct(F.col("opponent").alias("key"), F.lit(False).alias("schedule")))))
    t = roles.groupBy("season", F.col("key").alias("team")).agg(
        F.count(F.when(F.col("schedule"), 1)).alias("games"),
        F.max(F.when(~F.col("schedule"), F.col("opponent_rating"))).alias("rating"),
        F.avg(F.when(F.col("schedule"), F.col("opponent_rating"))).alias("opponent_rating"))
    rank = F.rank().over(Window.partitionBy("season").orderBy(F.col("opponent_rating").desc()))
    return t.select("season", "team", "games", "rating", "opponent_rating",
                    rank.alias("schedule_rank"))


def conference_strength(spark: SparkSession, root: str) -> DataFrame:
    """Per season and conference: member teams, their mean margin rating, the
    conference's record in non-conference games and its rank in the season by
    mean rating (1 = strongest).  Independents (no conference) are left out.

    Game sides are reduced to one row per team and season (its conference
    and non-conference results) before they meet the ratings, which hold one
    row per team and season as well; the conference aggregate and the rank
    window then see one row per team and per conference.
    """
    sides = team_sides(played_games(spark, root)).where(F.col("conference").isNotNull())
    non_conf = F.col("conference_game") == F.lit(False)
    per_team = sides.groupBy("season", "team").agg(
        F.max("conference").alias("conference"),
        F.count(F.when(non_conf, 1)).alias("nc_games"),
        F.count(F.when(non_conf & (F.col("points_for") > F.col("points_against")), 1)).alias("nc_wins"),
        F.count(F.when(non_conf & (F.col("points_for") < F.col("points_against")), 1)).alias("nc_losses"))
    ratings = margin_ratings(spark, root).select("season", "team", "rating")
    t = per_team.join(ratings, ["season", "team"]).groupBy("season", "conference").agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("rating").alias("mean_rating"),
        F.sum("nc_games").alias("non_conference_games"),
        F.sum("nc_wins").alias("non_conference_wins"),
        F.sum("nc_losses").alias("non_conference_losses"))
    rank = F.rank().over(Window.partitionBy("season").orderBy(F.col("mean_rating").desc()))
    return t.select(
        "season", "conference", "teams", "mean_rating", "non_conference_games",
        "non_conference_wins", "non_conference_losses",
        F.when(F.col("non_conference_games") > 0,
               F.col("non_conference_wins") / F.col("non_conference_games")
               ).alias("non_conference_win_share"),
        rank.alias("strength_rank"))
