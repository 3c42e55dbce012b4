import pytest
from pyspark.sql import functions as F

from gridiron.plans import drives
from gridiron.plans import drives_sql as S
from gridiron.testing import assert_matches_sql

CASES = [
    (drives.third_down_conversions, S.THIRD_DOWN_CONVERSIONS_SQL),
    (drives.red_zone_scoring, S.RED_ZONE_SCORING_SQL),
    (drives.expected_points_before_play, S.EXPECTED_POINTS_BEFORE_PLAY_SQL),
    (drives.drive_summaries, S.DRIVE_SUMMARIES_SQL),
    (drives.drive_efficiency_by_start, S.DRIVE_EFFICIENCY_BY_START_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_expected_points_added_by_hand(spark):
    """Two halves and overtime, made up for the test."""
    rows = [  # play, period, drive, offense, type, expected points before, and after
        (1, 1, 1, "A", "Rush", 1.0, 2.5),
        (2, 1, 1, "A", "Timeout", None, None),
        (3, 1, 1, "A", "Pass Reception", 2.5, -0.5),
        (4, 1, 2, "B", "Rush", 0.5, 0.0),
        (5, 3, 3, "A", "Interception Return Touchdown", 1.5, -7.0),
        (6, 3, 4, "A", "Kickoff", None, None),
        (7, 4, 5, "A", "Rushing Touchdown", 4.0, 7.0),
        (8, 4, 6, "B", "Rush", 1.0, 0.0),
        (9, 5, 7, "A", "Field Goal Good", 3.5, 3.0),
    ]
    plays = spark.createDataFrame([(p, 1, 2019, o, q, d, p, t, e) for p, q, d, o, t, e, _ in rows],
                                  "play_id bigint, game_id bigint, season bigint, offense string, period bigint, "
                                  "drive_number bigint, play_number bigint, play_type string, expected_points double")
    got = {r.play_id: (r.expected_points_after, r.epa) for r in drives.added_points(plays).collect()}
    assert got == {p: (after, after - before) for p, _, _, _, _, before, after in rows if before is not None}


def test_every_play_with_expected_points_is_counted(spark, sf001):
    known = drives.expected_points_before_play(spark, sf001).where("expected_points is not null").count()
    assert drives.expected_points_added(spark, sf001).agg(F.sum("plays")).first()[0] == known


def test_drives_count_snaps_only(spark):
    """Drives made up for the test."""
    rows = [(1, 1, "B", "A", 65, "Kickoff", 60), (1, 2, "A", "B", 75, "Rush", 5), (1, 3, "A", "B", 70, "Timeout", 0),
            (1, 4, "A", "B", 70, "Pass Reception", 12), (1, 5, "A", "B", 58, "Punt", 41),
            (2, 1, "B", "A", 80, "Rush", 3), (2, 2, "B", "A", 77, "Pass Interception Return", 30),
            (3, 1, "A", "B", 40, "Pass Interception", 0), (4, 1, "A", "B", 65, "Kickoff", 0)]
    plays = spark.createDataFrame([(d, 1, 2019, n, o, x, y, t, g) for d, n, o, x, y, t, g in rows],
                                  "drive_id bigint, game_id bigint, season bigint, play_number bigint, offense string, "
                                  "defense string, yards_to_goal bigint, play_type string, yards_gained bigint")
    got = {r.drive_id: (r.offense, r.defense, r.plays, r.yards, r.start_yards_to_goal, r.result)
           for r in drives.summarize_drives(plays).collect()}
    assert got == {1: ("A", "B", 2, 17, 75, "punt"), 2: ("B", "A", 2, 3, 80, "turnover"),
                   3: ("A", "B", 1, 0, 40, "turnover"), 4: ("A", "B", 0, 0, None, "other")}
