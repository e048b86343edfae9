"""Tables that follow landed responses: any split and order gives the batch result."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.plans import spreads, upkeep
from marketspark.plans.peers import coin_peers
from marketspark.streaming import jobs as streaming
from marketspark.streaming import live

UTC = dt.timezone.utc


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def tables(spark, data_dir, sample="odd"):
    return (spark.read.parquet(f"{data_dir}/{sample}/{t}.parquet") for t in ("payloads", "bars"))


def test_premiums_and_outages_do_not_depend_on_the_order_of_batches(spark, data_dir, scratch_dir):
    payloads, bars = tables(spark, data_dir)
    payloads = payloads.where("source IN ('spot_local', 'spot_foreign', 'fx_label')").cache()
    silence = dt.timedelta(hours=48)
    got = []
    for name, parts in [("whole", [F.lit(True)]), ("split", [F.abs(F.hash("fetch_id")) % 2 == k for k in (1, 0, 1)])]:
        at = lambda table: f"{scratch_dir}/{name}-{table}"
        for part in parts:  # the last part of the split lands twice
            live.refresh_premiums(payloads.where(part), bars, at("readings"), at("premiums"))
            live.watch_batch(payloads.where(part), at("fetches"), at("summaries"), at("alarms"), silence)
        got.append((rows_of(spark.read.parquet(at("premiums")).drop("year")), rows_of(live.outages(spark.read.parquet(at("summaries")), silence))))
        alarms = spark.read.parquet(at("alarms"))
        assert alarms.count() == alarms.select("source", "series", "silent_since").distinct().count() >= len(got[-1][1]) > 0
    assert got[0] == got[1] and got[0][0]


def test_streams_restart_from_their_checkpoints(spark, scratch_dir):
    """Made-up responses of two coins; the rate of the day lands last."""
    rows = [
        (1, "spot_local", "KRW-AA", '[{"trade_price":1500000}]'), (2, "spot_foreign", "AAUSDT", '{"price":"1000"}'),
        (3, "spot_local", "KRW-BB", '[{"trade_price":0}]'), (4, "spot_foreign", "BBUSDT", '{"price":"10"}'),
        (5, "fx_label", "USDKRW", "<th>기준 <b>환율</b></th><td>1,400.00원</td>"), (6, "spot_local", "KRW-BB", '[{"trade_price":14500}]')]
    bars = spark.createDataFrame([], "ticker string, ts timestamp, close double, loaded_at timestamp")
    seen = []
    for k, (fetch_id, source, series, body) in enumerate(rows):
        time = dt.datetime(2024, 5, 1 + 5 * (k > 2), k, tzinfo=UTC)
        spark.createDataFrame([(fetch_id, source, series, 1, dt.date(2024, 5, 1), time, 200, body)], streaming.PAYLOAD_SCHEMA).write.mode(
            "append").parquet(f"{scratch_dir}/landing")
        stream = lambda: streaming.read_payload_stream(spark, f"{scratch_dir}/landing", files_per_batch=1)
        at = lambda table: f"{scratch_dir}/{table}"
        streaming.run_to_completion(live.live_premiums(stream(), bars, at("readings"), at("premiums"), at("cp1")))
        streaming.run_to_completion(live.watch_sources(stream(), at("fetches"), at("summaries"), at("alarms"), at("cp2")))
        premiums = streaming.read_table(spark, at("premiums"), ["asset", "premium_percent"], "asset string, premium_percent double")
        seen.append(rows_of(premiums))
    assert seen == [[]] * 4 + [[("AA", 7.14)], [("AA", 7.14), ("BB", 3.57)]]
    silent = {r.series for r in spark.read.parquet(f"{scratch_dir}/alarms").collect()}
    assert silent == {"KRW-AA", "AAUSDT", "KRW-BB"} and spark.read.parquet(f"{scratch_dir}/alarms").count() == 3


def test_refresh_writes_months_with_changes_only_and_repeats_cleanly(spark, data_dir, scratch_dir):
    payloads, bars = tables(spark, data_dir, "sf0.01")
    readings, premiums = f"{scratch_dir}/readings", f"{scratch_dir}/premiums"
    early = F.col("fetched_at") < F.lit(dt.datetime(2026, 12, 28, tzinfo=UTC))
    upkeep.refresh_changed_premiums(spark, payloads.where(early), bars, readings, premiums)
    before = files_below(premiums)
    changes = upkeep.refresh_changed_premiums(spark, payloads.where(~early), bars.limit(0), readings, premiums)
    months = {r.date.year * 100 + r.date.month for r in changes.collect()}
    touched = {int(f.split("month=")[1].split("/")[0]) for f in before ^ files_below(premiums)}
    assert touched == months and before & files_below(premiums)
    assert rows_of(spark.read.parquet(premiums).drop("month")) == rows_of(upkeep.premiums_of(
        upkeep.last_by(upkeep.daily_readings(payloads, bars), upkeep.READING_KEYS, upkeep.NEWEST)))
    assert upkeep.refresh_changed_premiums(spark, payloads.where(~early), bars, readings, premiums).isEmpty()


@pytest.mark.parametrize("day", [dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2026, 11, 5, 7, tzinfo=UTC)])
def test_any_past_state_equals_a_rebuild(spark, data_dir, day):
    payloads, _ = tables(spark, data_dir)
    past = upkeep.price_versions(payloads.where(F.col("fetched_at") <= F.lit(day)))
    assert rows_of(upkeep.known_at(upkeep.price_versions(payloads), day)) == rows_of(
        past.where("known_until IS NULL").select("source", "series", "date", "value")) != []


def quotes(spark, values, asset="A"):
    """Made-up premiums, one a minute, with ids in order."""
    start = dt.datetime(2024, 5, 1, tzinfo=UTC)
    rows = [(k, asset, start + dt.timedelta(minutes=37 * k), v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "quote_id long, asset string, ts timestamp, premium_percent double")


def test_percentiles_from_daily_summaries_stay_within_their_bound(spark):
    random.seed(5)
    values = [round(random.gauss(2, 3), 2) for _ in range(6000)]
    days = spreads.daily_summaries(quotes(spark, values))
    assert days.count() > 100
    for order in ("date", F.desc("date")):
        for r in spreads.premium_percentiles(days.orderBy(order), [1, 5, 25, 50, 75, 95, 99]).collect():
            below, upto = np.mean(np.array(values) < r.premium_percent), np.mean(np.array(values) <= r.premium_percent)
            assert r.premium_percent in values and r.quotes == 6000
            assert 100 * below <= r.percentile + 1 and 100 * upto >= r.percentile - 1


def test_episodes_equal_a_plain_loop(spark):
    random.seed(8)
    value, values = 2.0, []
    for _ in range(900):
        value += random.choice([-0.5, 0, 0.5]) - (value - 2.5) * 0.05
        values.append(round(value, 1))
    want, current = [], None
    for k, v in enumerate(values):
        if current is None and v >= 3:
            current = [k, None, v, 0]
        elif current and v < 2:
            want.append((current[0], k, current[2], current[3]))
            current = None
        if current:
            current[2], current[3] = max(current[2], v), current[3] + 1
    want += [(current[0], None, current[2], current[3])] if current else []
    rows = quotes(spark, values)
    ids = {r.ts: r.quote_id for r in rows.collect()}
    got = spreads.premium_episodes(rows.repartition(5)).collect()
    assert sorted((r.quote_id, ids.get(r.ended_at), r.peak_premium, r.quotes) for r in got) == want and len(want) > 5
    assert all(values[ids[r.peak_at]] == r.peak_premium for r in got)


def test_peers_rank_ties_and_leave_out_constant_returns(spark):
    random.seed(2)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(100)]
    walk = [100.0]
    for _ in days[1:]:
        walk.append(walk[-1] * random.choice([0.98, 1.01, 1.03]))
    series = {"a": walk, "b": [2 * w for w in walk], "c": [4 * w for w in walk], "flat": [5.0] * 100, "short": walk[:50],
              "other": [random.uniform(1, 2) for _ in days]}
    rows = [(asset, day, price) for asset, prices in series.items() for day, price in zip(days, prices)]
    peers = coin_peers(spark.createDataFrame(rows, "asset string, date date, price double"))
    assert peers.count() == len(peers.collect())
    got = rows_of(peers.where("rank <= 2"))
    assert [(r[0], r[1], r[2], r[3]) for r in got if r[0] != "other"] == [
        ("a", 1, "b", 99), ("a", 2, "c", 99), ("b", 1, "a", 99), ("b", 2, "c", 99), ("c", 1, "a", 99), ("c", 2, "b", 99)]
    assert {r[4] for r in got if r[0] != "other"} == {1.0}
