"""Premium regimes: the best cut of short series, and planted shifts in long ones."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.plans.regimes import level_starts, premium_regimes, split_levels

DAY = dt.date(2024, 1, 1)


def cost(values, starts, penalty):
    parts = np.split(values, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)


@pytest.mark.parametrize("seed", range(30))
def test_cuts_equal_the_best_of_all_cuts(seed):
    r = np.random.default_rng(seed)
    n, least = int(r.integers(1, 13)), int(r.integers(1, 5))
    values = np.repeat(r.normal(0, 3, n), r.integers(1, 5, n))[:n] + r.normal(0, 0.5, n)
    penalty = float(r.uniform(0.1, 4))
    every = [[0, *cut] for k in range(n) for cut in combinations(range(1, n), k)
             if not k or min(np.diff([0, *cut, n])) >= least]
    got = split_levels(values, penalty, least)
    assert got in every
    assert cost(values, got, penalty) == pytest.approx(min(cost(values, c, penalty) for c in every))


@pytest.mark.parametrize("least", [1, 3, 14])
def test_columns_are_cut_like_single_series(spark, least):
    r = np.random.default_rng(least)
    series = [np.repeat(r.normal(0, 3, n), r.integers(1, 30, n))[:n] + r.normal(0, 0.5, n) for n in range(1, 60)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(series)], "k int, v array<double>")
    got = rows.select("k", level_starts(F.col("v"), F.lit(2.0), least).alias("starts")).orderBy("k").collect()
    assert [g.starts for g in got] == [split_levels(v, 2.0, least) for v in series]


def test_planted_shifts_are_found(spark):
    r = np.random.default_rng(5)
    levels = [(0, 400, 1.0), (400, 430, 9.0), (430, 1500, 2.5)]
    rows = [("AA", DAY + dt.timedelta(k), level + r.normal(0, 0.4)) for a, b, level in levels for k in range(a, b)]
    rows[100] = ("AA", rows[100][1], 30.0)  # one broken day is no regime
    rows += [("flat", DAY + dt.timedelta(k), 2.0 + 0.01 * (k % 2)) for k in range(300)]
    rows += [("flat", DAY, 2.0), ("flat", DAY, None), ("flat", None, 50.0), ("flat", DAY + dt.timedelta(900), float("nan"))]
    rows += [("one", DAY, 3.0), ("none", DAY, None), (None, DAY, 4.0)]
    frame = spark.createDataFrame(rows, "asset string, date date, premium_percent double")
    found = {}
    for g in premium_regimes(frame.repartition(7)).orderBy("asset", "regime").collect():
        found.setdefault(g.asset, []).append(g)
    assert set(found) == {"AA", "flat", "one", None}
    assert len(found["flat"]) == len(found["one"]) == len(found[None]) == 1 and found["flat"][0].days == 300
    got = found["AA"]
    assert [g.days for g in got] == [400, 30, 1070] and [g.regime for g in got] == [1, 2, 3]
    assert [g.started_on for g in got] == [DAY + dt.timedelta(a) for a, _, _ in levels]
    assert got[0].shift is None and got[1].shift == pytest.approx(got[1].level - got[0].level)
    assert premium_regimes(frame.limit(0)).count() == 0
