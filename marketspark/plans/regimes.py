"""Spans of days between which the level of a premium shifted for good."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Noise that every series is taken to have, in percentage points: premiums that hardly
#: move would else shift with each rounding.
LEAST_NOISE = 0.05


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def median(values: Column) -> Column:
    """The median of an array without nulls; null for an empty one."""
    middle = lambda v: (F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2
    return let(F.sort_array(values), middle)


def noise_of(values: Column) -> Column:
    """Standard deviation around the level, from the median step between neighbours: shifts
    are rare steps, so they don't count as noise."""
    steps = F.transform(F.slice(values, 2, F.size(values)), lambda v, k: F.abs(v - values[k]))
    return F.greatest(F.lit(LEAST_NOISE), median(steps) / (0.6745 * 2 ** 0.5))


def without_spikes(values: Column, noise: Column) -> Column:
    """``values``, held within five times the noise of the median of the week around them."""

    def held(value: Column, k: Column) -> Column:
        first = F.greatest(k - 3, F.lit(0))
        around = median(F.slice(values, first + 1, k + 4 - first))
        return let(around, lambda m: F.greatest(F.least(value, m + 5 * noise), m - 5 * noise))

    return F.transform(values, held)


def running_sums(values: Column) -> Column:
    """Sums of the first 0, 1, 2 ... values."""
    return F.aggregate(values, F.array(F.lit(0.0)), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))


def level_starts(values: Column, penalty: Column, least_days: int) -> Column:
    """``split_levels`` for a column of arrays."""
    n = F.size(values)

    def cuts(total: Column, squares: Column) -> Column:
        """For every number of values, where their last segment starts."""

        def extend(found: Column, end: Column) -> Column:
            def cost(cost: Column, start: Column) -> Column:
                gone = total[end] - total[start]
                return cost + squares[end] - squares[start] - gone * gone / (end - start) + penalty

            # Nothing starts within ``least_days`` but the first segment.
            able = F.slice(found["costs"], 1, F.greatest(F.lit(1), end - least_days + 1))
            costs = F.when(end < F.least(n, F.lit(least_days)), F.array(F.lit(float("inf")))).otherwise(F.transform(able, cost))
            return let(costs, lambda c: let(F.array_min(c), lambda least: F.struct(
                F.array_append(found["costs"], least).alias("costs"),
                F.array_append(found["starts"], F.array_position(c, least).cast("int") - 1).alias("starts"))))

        first = F.struct(F.array(F.lit(0.0)).alias("costs"), F.array(F.lit(0)).alias("starts"))
        return F.aggregate(F.sequence(F.lit(1), n), first, extend, lambda found: found["starts"])

    def back(found: Column) -> Column:
        before = lambda starts, _: F.when(starts[0] > 0, F.array_prepend(starts, found[starts[0]])).otherwise(starts)
        return F.aggregate(found, F.array(F.element_at(found, -1)), before)

    mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / n
    centred = let(mean, lambda m: F.transform(values, lambda v: v - m))
    return let(centred, lambda c: let(running_sums(c), lambda total: let(
        running_sums(F.transform(c, lambda v: v * v)), lambda squares: let(cuts(total, squares), back))))


def split_levels(values: np.ndarray, penalty: float, least_days: int) -> list[int]:
    """Where the segments of ``values`` start, so that their squared distances from their own
    mean plus ``penalty`` for each segment are least in sum.

    Each segment has at least ``least_days`` values; shorter series are one segment. Of equal
    sums, the one with the longest last segment counts. This is for a single series in memory;
    ``level_starts`` does the same for a column.
    """
    n = len(values)
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(min(n, least_days), n + 1):
        starts = np.arange(max(1, end - least_days + 1))
        sums = total[end] - total[starts]
        costs = best[starts] + squares[end] - squares[starts] - sums * sums / (end - starts) + penalty
        last[end] = np.argmin(costs)
        best[end] = costs[last[end]]
    found = [int(last[n])]
    while found[-1]:
        found.append(int(last[found[-1]]))
    return found[::-1]


def premium_regimes(premiums: DataFrame, least_days: int = 14, strictness: float = 12.0) -> DataFrame:
    """``(asset, regime, started_on, ended_on, days, level, shift)``: the levels each asset's
    premium kept, in order, from daily ``(asset, date, premium_percent)``.

    ``level`` is the median of the regime's ``days`` values, ``shift`` its distance from the level
    before (null for the first). A shift counts if it explains more than ``strictness`` times
    the series' noise and the logarithm of its length; a broken quote of a day or two is no
    shift. Days without a finite premium are left out; of several rows for a day their mean
    counts. An asset has a value a day, so that its history fits a task.
    """
    finite = F.col("premium_percent").between(-1.7e308, 1.7e308)
    days = premiums.where(finite & F.col("date").isNotNull()).groupBy("asset", "date").agg(
        F.avg("premium_percent").alias("premium_percent"))

    rows = F.sort_array(F.collect_list(F.struct("date", "premium_percent")))

    def starts(values: Column) -> Column:
        penalty = lambda noise: strictness * noise * noise * F.log(F.size(values) + F.lit(1))
        return let(noise_of(values), lambda noise: let(without_spikes(values, noise), lambda calm: let(
            penalty(noise), lambda p: level_starts(calm, p, least_days))))

    def regimes(rows: Column, starts: Column) -> Column:
        def regime(start: Column, k: Column) -> Column:
            end = F.coalesce(F.get(starts, k + 1), F.size(rows))
            return let(F.slice(rows, start + 1, end - start), lambda own: F.struct(
                (k + 1).alias("regime"), own[0]["date"].alias("started_on"), F.element_at(own, -1)["date"].alias("ended_on"),
                F.size(own).alias("days"), median(own["premium_percent"]).alias("level")))

        return F.transform(starts, regime)

    found = days.groupBy("asset").agg(rows.alias("rows")).select("asset", let(F.col("rows"), lambda rows: let(
        let(rows["premium_percent"], starts), lambda starts: let(regimes(rows, starts), lambda found: F.transform(
            found, lambda r, k: r.withField("shift", r["level"] - F.get(found, k - 1)["level"]))))).alias("found"))
    return found.select("asset", F.inline("found"))
