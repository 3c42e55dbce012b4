import datetime as dt

import pytest

from gridiron.sources.tables import WIN_PROBABILITY_DDL, schema_of
from gridiron.streaming import alerts, jobs


def _land(spark, rows, ddl, folder, number, start):
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/landed/batch-{number}")
    stream = spark.readStream.schema(schema_of(ddl)).parquet(f"{folder}/landed/batch-*")
    start(stream, f"{folder}/store", f"{folder}/checkpoint").awaitTermination()


def test_windows_count_plays_not_landings(spark, scratch):
    """Landings made up for the test."""
    ddl = "play_id bigint, game_id bigint, period bigint, wallclock timestamp"
    at = lambda hour, minute: dt.datetime(2020, 9, 5, hour, minute)
    batches = [
        [(1, 1, 1, at(12, 1)), (1, 1, 1, at(12, 1)), (2, 1, 1, at(12, 5)), (3, 1, 1, None)],
        [(2, 1, 1, at(12, 5)), (4, 1, 1, at(12, 14)), (5, 1, 2, at(18, 0))],
        [(6, 1, 1, at(12, 10)), (7, 1, 3, at(23, 0))],  # play 6 comes too late
        [(8, 1, 4, at(23, 5))],
    ]
    for number, rows in enumerate(batches):
        _land(spark, rows, ddl, scratch, number, jobs.late_play_counts_stream)
    got = {(r.period, r.window_start): r.plays for r in spark.read.parquet(f"{scratch}/store").collect()}
    assert got == {(1, at(12, 0)): 3, (2, at(18, 0)): 1}


def test_failed_write_keeps_earlier_games(spark, scratch, monkeypatch):
    def row(game, play, share):
        return (game, play, play, 1, "A", 2, "B", None, True, 0, 0, 60, 50, 1, 10, share, False)

    _land(spark, [row(1, 1, 0.5), row(2, 1, 0.4)], WIN_PROBABILITY_DDL, scratch, 0, jobs.live_win_probability_stream)
    whole = jobs.write_partitions

    def broken(rows, path, keys):
        whole(rows.withColumn("home_win_prob", jobs.F.raise_error(jobs.F.lit("made up for the test")).cast("double")), path, keys)

    monkeypatch.setattr(jobs, "write_partitions", broken)
    with pytest.raises(Exception):
        _land(spark, [row(1, 2, 0.9)], WIN_PROBABILITY_DDL, scratch, 1, jobs.live_win_probability_stream)
    read = lambda: {r.game_id: (r.home_win_prob, r.plays_seen) for r in jobs.read_live_win_probability(spark, f"{scratch}/store").collect()}
    assert read() == {1: (0.5, 1), 2: (0.4, 1)}
    monkeypatch.setattr(jobs, "write_partitions", whole)
    _land(spark, [row(3, 1, 0.1)], WIN_PROBABILITY_DDL, scratch, 2, jobs.live_win_probability_stream)
    assert read() == {1: (0.9, 2), 2: (0.4, 1), 3: (0.1, 1)}


def test_lead_changes_read_each_landing_once(spark, scratch):
    """Plays made up for the test: B's lead in play 2 is withdrawn by a correction, play 3 lands late."""
    ddl = ("play_id bigint, game_id bigint, season bigint, season_type string, week bigint, landed_at timestamp, drive_number bigint, "
           "play_number bigint, period bigint, offense string, defense string, offense_score bigint, defense_score bigint")

    def play(number, day, ours, theirs):
        return (number, 1, 2020, "regular", 1, dt.datetime(2020, 9, day), 1, number, 1, "A", "B", ours, theirs)

    batches = [([play(1, 1, 7, 0), play(2, 1, 7, 10), play(2, 1, 7, 10), play(4, 1, 14, 10)], [(2, "B", "A", 3), (4, "A", "B", 4)]),
               ([play(2, 2, 7, 7), play(3, 2, 7, 9)], [(3, "B", "A", 2), (4, "A", "B", 4)])]
    for number, (rows, expected) in enumerate(batches):
        spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/landed/batch-{number}")
        stream = spark.readStream.schema(schema_of(ddl)).parquet(f"{scratch}/landed/batch-*")
        query = alerts.lead_change_stream(stream, f"{scratch}/store", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(rows)
        got = alerts.read_lead_changes(spark, f"{scratch}/store").collect()
        assert sorted((r.play_id, r.leader, r.previous_leader, r.margin) for r in got) == expected
