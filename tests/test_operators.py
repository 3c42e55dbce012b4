import pytest
from pyspark.sql import functions as F
from gridiron.operators import nested, plays as P
from gridiron.plans import profiles


def test_split_filters_and_run_attempt(spark):
    df = spark.createDataFrame(
        [("A pass to B",), ("C run for 3",), ("Pass to Runner",), ("pass and run",)], "play_text string")
    assert P.play_split(df, "pass").count() == 2
    assert P.play_split(df, "rush").count() == 2
    assert P.play_split(df, "all").count() == 4
    with pytest.raises(ValueError):
        P.play_split(df, "punt")
    flags = [r.run_attempt for r in P.label_run_attempt(df).collect()]
    assert flags == [0, 1, 0, 1]


def test_field_position_repairs_in_order(spark):
    df = spark.createDataFrame(
        [("A", "A", 30, 5), ("A", "B", 100, 3), ("A", "B", 0, 0), ("A", "A", 98, 5)],
        "offense string, away string, yard_line long, distance long")
    got = [(r.yard_line, r.distance) for r in P.normalize_field_position(df).collect()]
    # mirrored for the away offense; 100 -> 99 and then past the goal -> mirrored to 1;
    # 0 -> 1 with distance 0 -> 1; 98 for the away offense -> 2
    assert got == [(70, 5), (1, 3), (1, 1), (2, 5)]


def test_success_thresholds_and_forced_failures(spark):
    df = spark.createDataFrame(
        [(1, 10, 5, "Rush"), (1, 10, 4, "Rush"), (2, 10, 7, "Rush"), (2, 10, 6, "Rush"),
         (3, 2, 2, "Rush"), (4, 2, 1, "Rush"), (1, 10, 20, "Sack"), (0, 10, 20, "Rush"),
         (1, 10, 30, "Pass Interception Return")],
        "down long, distance long, yards_gained long, play_type string")
    out = df.transform(P.gain_ratio).transform(P.label_success)
    assert [r.success for r in out.collect()] == [1, 0, 1, 0, 1, 0, 0, 0, 1]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, (2.0, 3.0), "x")], "team int, overall struct<total:double, quarter1:double>, v string")
    s = nested.suffix_columns(df, "_ppa", keep=["team"])
    assert s.columns == ["team", "overall_ppa", "v_ppa"]
    t = nested.extract_totals(df, ["overall"], "quarter1")
    assert t.first().overall == 3.0
    tagged = nested.tag_rows(df, down=2, v="y")
    assert tagged.first().down == 2 and tagged.first().v == "y"
    dup = df.select("team", "v", F.col("v").alias("V"), F.lit(9).alias("team"))
    fw = nested.first_wins_columns(dup, drop=["v"])
    assert fw.columns == ["team", "V"]
    assert tuple(fw.first()) == (1, "x")


def test_align_players_full_outer(spark):
    a = spark.createDataFrame([(1, "A", "X", 1.0), (1, "B", "X", 2.0)], "game_id int, player string, team string, avg double")
    b = spark.createDataFrame([(1, "A", "Y", 0.3), (1, "C", "Z", 0.2)], "game_id int, player string, team string, share double")
    got = sorted(tuple(r) for r in nested.align_players(a, b).collect())
    assert got == [(1, "A", "X", 1.0, 0.3), (1, "B", "X", 2.0, None), (1, "C", None, None, 0.2)]
