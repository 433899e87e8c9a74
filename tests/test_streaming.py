"""Streams stopped and resumed from their checkpoints equal the batch results."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

from frames import assert_same_rows
from flightgauge import schemas
from flightgauge.operators import ingest, marts, staging
from flightgauge.streaming import aggregates, ingest as stream_ingest, sources


def split_files(data_root, name, target, parts):
    """Copy a table into ``parts`` files, written one after another."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_weather_daily_resumes(spark, data_root, scratch):
    src = os.path.join(scratch, "weather_raw")
    staged = os.path.join(scratch, "later")
    split_files(data_root, "weather_raw", staged, 4)
    os.makedirs(src)
    work = os.path.join(scratch, "work")
    for i, name in enumerate(sorted(os.listdir(staged))):
        os.rename(os.path.join(staged, name), os.path.join(src, name))
        if i in (1, 3):
            aggregates.maintain(spark, src, schemas.WEATHER_RAW, aggregates.weather_daily_updates, work, 1)
    epochs = len(os.listdir(os.path.join(work, "changes")))
    aggregates.maintain(spark, src, schemas.WEATHER_RAW, aggregates.weather_daily_updates, work, 1)
    assert len(os.listdir(os.path.join(work, "changes"))) == epochs
    got = aggregates.weather_daily_state(spark, work)
    weather = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_raw.parquet"))
    cols = staging.DAILY_WEATHER_COLUMNS
    assert_same_rows(rows(got, cols), rows(staging.stg_weather_daily(weather), cols))


def test_kpis_and_hourly_resume(spark, data_root, scratch):
    src = os.path.join(scratch, "flights_raw")
    split_files(data_root, "flights_raw", src, 3)
    work_k, work_h = os.path.join(scratch, "k"), os.path.join(scratch, "h")
    for _ in range(2):
        aggregates.maintain(spark, src, schemas.FLIGHTS_RAW, aggregates.delay_kpi_updates, work_k, 1)
        aggregates.maintain(spark, src, schemas.FLIGHTS_RAW, aggregates.hourly_arrival_updates, work_h, 2)
    flights = spark.read.parquet(os.path.join(data_root, "sf0.001", "flights_raw.parquet"))
    want = marts.delay_kpis(staging.stg_flights(flights))
    got = aggregates.delay_kpi_state(spark, work_k)
    assert_same_rows(rows(got, aggregates.KPI_VALUES), rows(want, aggregates.KPI_VALUES))
    hourly = aggregates.hourly_arrival_state(spark, work_h)
    assert hourly.groupBy().sum("flights").first()[0] == flights.where("arrival_scheduled IS NOT NULL").count()


def test_ingest_stream_resumes(spark, data_root, scratch):
    f_src, w_src = os.path.join(scratch, "fr"), os.path.join(scratch, "wr")
    f_files = split_files(data_root, "flight_responses", os.path.join(scratch, "f_later"), 2)
    w_files = split_files(data_root, "weather_responses", os.path.join(scratch, "w_later"), 2)
    os.makedirs(f_src)
    os.makedirs(w_src)
    tracked = spark.read.parquet(os.path.join(data_root, "sf0.001", "tracked_airports.parquet"))
    work = os.path.join(scratch, "work")
    for i in range(2):
        os.rename(f_files[i], os.path.join(f_src, os.path.basename(f_files[i])))
        os.rename(w_files[i], os.path.join(w_src, os.path.basename(w_files[i])))
        stream_ingest.run_ingest_stream(spark, f_src, w_src, tracked, work, 1)
    # The same responses landed again, in new files, add nothing.
    shutil.copy(os.path.join(f_src, os.path.basename(f_files[0])), os.path.join(f_src, "again.parquet"))
    shutil.copy(os.path.join(w_src, os.path.basename(w_files[0])), os.path.join(w_src, "again.parquet"))
    stream_ingest.run_ingest_stream(spark, f_src, w_src, tracked, work, 1)
    got = rows(stream_ingest.landed_counts(spark, work), ["source", "batch_id", "rows"])
    responses = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_responses.parquet"))
    weather = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_responses.parquet"))
    flights = ingest.ingest_flights(responses, tracked).groupBy("batch_id").count()
    readings, _ = ingest.ingest_weather(weather)
    want = ([("flight", r.batch_id, r["count"]) for r in flights.collect()]
            + [("weather", r.batch_id, r["count"]) for r in readings.groupBy("batch_id").count().collect()])
    assert_same_rows(got, want)


def test_a_streamed_batch_lands_as_one_file(spark, scratch):
    # Made-up failed calls of one batch, which shuffling by name spreads over all tasks.
    calls = [(f"raw/{i}", "b", dt.datetime(2025, 3, 1), "CAI", 503, None) for i in range(5000)]
    spark.createDataFrame(calls, schemas.WEATHER_RESPONSES).write.parquet(f"{scratch}/weather")
    spark.createDataFrame([], schemas.FLIGHT_RESPONSES).write.parquet(f"{scratch}/flights")
    tracked = spark.createDataFrame([("CAI",)], "iata_code string")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with responses of many megabytes
    try:
        stream_ingest.run_ingest_stream(spark, f"{scratch}/flights", f"{scratch}/weather", tracked, f"{scratch}/work")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    landed = [f for f in os.listdir(f"{scratch}/work/weather_rejects/epoch=0/batch_id=b") if f.endswith(".json")]
    assert len(landed) == 1


def test_each_micro_batch_is_read_once(spark, scratch, monkeypatch):
    # Made-up responses: names that come again or are missing, a failed call and a body that is no JSON.
    at, page = dt.datetime(2025, 3, 1), '{"data": [{"departure": {"iata": "CAI"}, "arrival": {"iata": "DXB"}}]}'
    files = [[("a", "1", 200, page), ("a", "1", 200, page), (None, "1", 200, page), ("b", None, 200, page)],
             [("a", "1", 200, page), (None, "2", 200, page), ("c", "2", None, None), ("d", "2", 200, "{")]]
    for calls in files:
        pages = [(name, batch, at, status, body) for name, batch, status, body in calls]
        weather = [(name, batch, at, "CAI", status, body) for name, batch, status, body in calls]
        for name, calls, schema in (("f", pages, schemas.FLIGHT_RESPONSES), ("w", weather, schemas.WEATHER_RESPONSES)):
            spark.createDataFrame(calls, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    progress = []

    def run_to_end(query):
        sources.run_to_end(query)
        progress.extend(p["numInputRows"] for p in query.recentProgress if p["numInputRows"])

    monkeypatch.setattr(stream_ingest, "run_to_end", run_to_end)
    tracked, work = spark.createDataFrame([("CAI",)], "iata_code string"), f"{scratch}/work"
    stream_ingest.run_ingest_stream(spark, f"{scratch}/f", f"{scratch}/w", tracked, work, 1)
    assert_same_rows(rows(stream_ingest.landed_counts(spark, work), ["source", "batch_id", "rows"]),
                     [(source, batch, n) for source in ("flight", "weather") for batch, n in (("1", 2), ("2", 1), (None, 1))])
    rejects = stream_ingest.read_streamed(spark, work, "weather_rejects", "weather", "object_name string, reason string")
    assert sorted((r.object_name, r.reason) for r in rejects.collect()) == [("c", "no_answer"), ("d", "bad_json")]
    assert progress == [4, 4, 4, 4]


def test_a_replayed_micro_batch_lands_its_responses_again(spark, scratch):
    # Made-up responses: two calls, the first of them landed twice.
    at = dt.datetime(2025, 3, 1)
    batch = spark.createDataFrame([("a", at), ("a", at), ("b", at)], "object_name string, fetched_at timestamp")
    ledger = f"{scratch}/ledger"
    assert sorted(r.object_name for r in stream_ingest.unseen(batch, ledger, 0).collect()) == ["a", "b"]
    spark.createDataFrame([("a",)], "object_name string").write.parquet(f"{ledger}/epoch=0/day=2025-03-01")
    assert [r.object_name for r in stream_ingest.unseen(batch, ledger, 1).collect()] == ["b"]
    assert stream_ingest.unseen(batch, ledger, 0).count() == 2


def test_compacted_change_log_reads_the_same(spark, data_root, scratch):
    from flightgauge.streaming.sources import compact_changelog
    src = os.path.join(scratch, "weather_raw")
    staged = os.path.join(scratch, "later")
    files = split_files(data_root, "weather_raw", staged, 4)
    os.makedirs(src)
    work = os.path.join(scratch, "work")
    cols = staging.DAILY_WEATHER_COLUMNS
    for i, path in enumerate(files):
        os.rename(path, os.path.join(src, os.path.basename(path)))
        aggregates.maintain(spark, src, schemas.WEATHER_RAW, aggregates.weather_daily_updates, work, 1)
        before = rows(aggregates.weather_daily_state(spark, work), cols)
        if i in (1, 2):
            compact_changelog(spark, f"{work}/changes", aggregates.DAILY_KEYS, aggregates.DAILY_VALUES)
            assert_same_rows(rows(aggregates.weather_daily_state(spark, work), cols), before)
    weather = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_raw.parquet"))
    assert_same_rows(rows(aggregates.weather_daily_state(spark, work), cols),
                     rows(staging.stg_weather_daily(weather), cols))
