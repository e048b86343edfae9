"""Stored tables and streaming jobs: snapshots, upserts, restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketspark.sources import decoded, tables
from marketspark.streaming import jobs as streaming


def test_snapshot_is_date_ordered_and_refuses_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    df = spark.createDataFrame([(dt.date(2024, 1, 1 + (i * 7) % 28), i) for i in range(28)], "date date, v int")
    assert tables.write_snapshot(df, path)
    back = spark.read.parquet(path)
    files = back.select(F.input_file_name().alias("f"), "date").collect()
    by_file = {}
    for f, d in files:
        by_file.setdefault(f, []).append(d)
    assert all(ds == sorted(ds) for ds in by_file.values())
    assert back.count() == 28
    assert not tables.write_snapshot(df.limit(0), path)
    assert spark.read.parquet(path).count() == 28


def test_upsert_table_rewrites_touched_years_and_repeats_cleanly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "closes")
    schema = "series string, date date, value double"
    first = spark.createDataFrame([("a", dt.date(2023, 5, 1), 1.0), ("a", dt.date(2024, 5, 1), 2.0)], schema)
    tables.upsert_table(spark, path, first, ["series", "date"])
    incoming = spark.createDataFrame([("a", dt.date(2024, 5, 1), None), ("b", dt.date(2024, 6, 1), 3.0)], schema)
    once = sorted(map(tuple, tables.upsert_table(spark, path, incoming, ["series", "date"]).collect()))
    twice = sorted(map(tuple, tables.upsert_table(spark, path, incoming, ["series", "date"]).collect()))
    assert once == twice == [("a", dt.date(2023, 5, 1), 1.0), ("a", dt.date(2024, 5, 1), None),
                             ("b", dt.date(2024, 6, 1), 3.0)]


def _split_payloads(spark, root, folder, parts):
    p = spark.read.parquet(os.path.join(root, "payloads.parquet"))
    for i in range(parts):
        p.where(F.abs(F.hash("fetch_id")) % parts == i).write.parquet(os.path.join(folder, f"part{i}"))
        for f in os.listdir(os.path.join(folder, f"part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{i}", f), os.path.join(folder, f"payloads-{i}-{f}"))


def test_stream_refresh_in_batches_with_restart_equals_one_batch(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _split_payloads(spark, root, landing, 3)
    cols = ["source", "series", "date", "value", "fetched_at"]
    schema = "source string, series string, date date, value double, fetched_at timestamp"

    def run(table, checkpoint, files_per_batch, glob):
        stream = streaming.read_payload_stream(spark, landing, glob, files_per_batch)
        streaming.run_to_completion(streaming.incremental_refresh(stream, table, checkpoint, 7))
        return sorted(map(tuple, streaming.read_table(spark, table, cols, schema).collect()), key=repr)

    whole = run(os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "cp1"), None, "payloads-*.parquet")
    split_table, cp = os.path.join(scratch_dir, "two"), os.path.join(scratch_dir, "cp2")
    run(split_table, cp, 1, "payloads-0-*.parquet")
    again = run(split_table, cp, 1, "payloads-*.parquet")
    assert again == whole
    assert len(whole) > 0


def test_stream_decode_equals_batch_and_quarantines(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _split_payloads(spark, root, landing, 2)
    table, quarantine = os.path.join(scratch_dir, "decoded"), os.path.join(scratch_dir, "q")
    stream = streaming.read_payload_stream(spark, landing, "payloads-*.parquet", 1)
    streaming.run_to_completion(streaming.stream_decode_payloads(stream, table, quarantine,
                                                                 os.path.join(scratch_dir, "cp")))
    batch = decoded.decoded_values(decoded.classified_values(spark.read.parquet(os.path.join(root, "payloads.parquet"))))
    cols = batch.columns
    got = sorted(map(tuple, spark.read.parquet(table).select(*cols).collect()), key=repr)
    want = sorted(set(map(tuple, batch.collect())), key=repr)
    assert got == want
    q = spark.read.parquet(quarantine)
    assert q.count() == q.select("fetch_id").distinct().count()


def test_daily_refresh_is_idempotent(spark, data_dir, scratch_dir):
    import datetime as dt

    from marketspark.plans import refresh

    root = os.path.join(data_dir, "sf0.01")

    def read(name):
        return spark.read.parquet(os.path.join(root, f"{name}.parquet"))

    out = os.path.join(scratch_dir, "tables")
    run_date = dt.date(2026, 12, 30)
    p, b, q, s = read("payloads"), read("bars"), read("quotes"), read("asset_symbols")
    refresh.refresh_all_full(spark, p, b, s, out, run_date - dt.timedelta(days=1))

    def snapshot():
        return {t: sorted(map(tuple, spark.read.parquet(os.path.join(out, t)).collect()), key=repr)
                for t in refresh.TABLES}

    first_counts = sorted(map(tuple, refresh.refresh_all_daily(spark, p, b, q, s, out, run_date).collect()))
    first = snapshot()
    second_counts = sorted(map(tuple, refresh.refresh_all_daily(spark, p, b, q, s, out, run_date).collect()))
    assert first_counts == second_counts
    assert snapshot() == first


def test_one_date_and_one_year_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(200_000).selectExpr("concat('s', id) AS series", "DATE '2024-03-01' AS date", "rand(1) AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.write_snapshot(rows, os.path.join(scratch_dir, "snapshot"))
        tables.upsert_table(spark, os.path.join(scratch_dir, "upserted"), rows, ["series", "date"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name in ("snapshot", "upserted"):
        stored = spark.read.parquet(os.path.join(scratch_dir, name))
        assert stored.count() == 200_000 and stored.select(F.input_file_name()).distinct().count() > 3


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, scratch_dir):
    from marketspark import jobs

    whole = os.path.join(data_dir, "odd")
    spark.read.parquet(f"{whole}/payloads.parquet").repartition(3).write.parquet(f"{scratch_dir}/payloads.parquet")
    for job in (jobs.incremental_refresh_stream_job, jobs.stream_decode_payloads_job):
        one, many = (sorted(map(tuple, job(spark, root).collect()), key=repr) for root in (whole, scratch_dir))
        assert one == many and one


def test_later_batch_leaves_other_months_alone(spark, data_dir, scratch_dir):
    payloads = spark.read.parquet(f"{data_dir}/sf0.001/payloads.parquet")
    table, quarantine = f"{scratch_dir}/decoded", f"{scratch_dir}/quarantine"

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(scratch_dir) for f in names if f.endswith(".parquet")}

    streaming.decode_batch(payloads.where("year(fetched_at) < 2024"), table, quarantine)
    before = files()
    streaming.decode_batch(payloads.where("year(fetched_at) >= 2024"), table, quarantine)
    assert before < files()
    failed = payloads.where("status <> 200").select("fetch_id").distinct().count()
    assert spark.read.parquet(quarantine).where("class = 'failed' AND status IS NOT NULL").count() == failed > 0


def test_first_daily_run_after_an_empty_full_run_stores_all_rows(spark, data_dir, scratch_dir):
    from marketspark.plans import panels, refresh

    p, b, q, s = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("payloads", "bars", "quotes", "asset_symbols"))
    run_date = dt.date(2026, 12, 30)
    refresh.refresh_all_full(spark, p.limit(0), b.limit(0), s, scratch_dir, run_date)
    counts = {r.table_name: r.rows for r in refresh.refresh_all_daily(spark, p, b, q, s, scratch_dir, run_date).collect()}
    landed = refresh.landed_by(p, b, run_date)
    assert counts["stock"] == panels.stock_panel(landed[1], landed[0]).count() > 1


PAYLOADS = streaming.PAYLOAD_SCHEMA


def fetch(fetch_id, source, series, body, day=1, status=200, page=1):
    """A response made up for the test."""
    at = dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc)
    return fetch_id, source, series, page, at.date(), at, status, body


CANDLES = '[[1714521600000,"1","1","1","7.5"]]'
SCORES = '{"data":[{"value":"40","timestamp":"1714521600"}]}'


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_streams_pass_batches_without_bad_responses_or_prices(spark, scratch_dir):
    """Batches in turn: good responses only, sentiment only, none at all, then one of each."""
    batches = {
        "a": [fetch(1, "klines", "AUSDT", CANDLES)], "b": [fetch(2, "crypto_sentiment", "c", SCORES)], "c": [],
        "d": [fetch(3, "klines", "BUSDT", CANDLES, 2), fetch(4, "klines", "BUSDT", None, 2, 500)]}
    for first in ("a", "b", "c"):
        landing = f"{scratch_dir}/{first}"
        for name in [first, *batches]:
            if not os.path.exists(f"{landing}/{name}.parquet"):
                land(spark, landing, name, batches[name])
            stream = lambda: streaming.read_payload_stream(spark, f"{landing}/*.parquet", files_per_batch=1)
            streaming.run_to_completion(streaming.stream_decode_payloads(
                stream(), f"{landing}/values", f"{landing}/bad", f"{landing}/cp1"))
            streaming.run_to_completion(streaming.incremental_refresh(stream(), f"{landing}/prices", f"{landing}/cp2", 7))
        assert {r.fetch_id for r in spark.read.parquet(f"{landing}/values").collect()} == {1, 2, 3}
        assert [r.fetch_id for r in spark.read.parquet(f"{landing}/bad").collect()] == [4]
        assert {r.series for r in spark.read.parquet(f"{landing}/prices").collect()} == {"AUSDT", "BUSDT"}


def test_upserts_keep_stored_rows_without_a_date(spark, scratch_dir):
    path, schema = f"{scratch_dir}/t", "series string, date date, value double"
    upsert = lambda *rows: tables.upsert_table(spark, path, spark.createDataFrame(rows, schema), ["series", "date"])
    upsert(("a", None, 1.0), ("a", dt.date(2024, 1, 1), 2.0))
    upsert(("b", None, 3.0))
    upsert(("b", None, 4.0))
    got = {tuple(r) for r in upsert().collect()}
    assert got == {("a", None, 1.0), ("a", dt.date(2024, 1, 1), 2.0), ("b", None, 4.0)}


def test_a_table_that_cannot_be_read_is_not_taken_for_a_missing_one(spark, scratch_dir):
    broken = f"{scratch_dir}/broken"
    os.makedirs(broken)
    assert not tables.table_exists(spark, broken) and not tables.table_exists(spark, f"{scratch_dir}/none")
    with open(f"{broken}/part-0.parquet", "w") as f:
        f.write("no parquet")
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1), 2.0)], "series string, date date, value double")
    with pytest.raises(Exception, match="part-0"):
        tables.upsert_table(spark, broken, rows, ["series", "date"])
