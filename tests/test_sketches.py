import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridiron.plans import sketches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_athletes_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.season, r.team): r for r in sketches.approx_distinct_athletes(spark, root).collect()}
    s = spark.read.parquet(f"{root}/player_play_stats.parquet")
    exact = s.groupBy("season", "team").agg(F.countDistinct("athlete_id").alias("a"),
                                            F.countDistinct("play_id").alias("p")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.season, r.team)]
        assert g.plays == r.p
        assert abs(g.athletes - r.a) <= 0.05 * r.a


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ppa_quantiles_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{root}/plays.parquet", columns=["offense", "ppa"]).dropna()
    values = {t: sorted(g.ppa) for t, g in pdf.groupby("offense")}
    out = sketches.approx_ppa_quantiles(spark, root).collect()
    assert {r.team for r in out} == set(values)
    for r in out:
        v = values[r.team]
        n = len(v)
        assert r.n == n
        for q, x in zip(sketches.PPA_QUANTILES, (r.p25, r.p50, r.p75, r.p90)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks, "returned value must be one of the offense's values"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_offenses_bounds(spark, sf001, share):
    pdf = pd.read_parquet(f"{sf001}/plays.parquet", columns=["offense"])
    total = len(pdf)
    counts = pdf.offense.value_counts()
    got = {r.team: r.est_plays for r in sketches.approx_heavy_offenses(spark, sf001, share).collect()}
    for team, c in counts.items():
        if c >= share * total:
            assert team in got
        if c < 0.9 * share * total:
            assert team not in got
    for team, est in got.items():
        assert abs(est - counts[team]) <= 0.001 * total
