"""Streaming jobs: stopped and restarted over files arriving in row order, they end at the batch result."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from sirenscope.plans import reference_sql
from sirenscope.sources.tables import INCIDENTS, TRAFFIC
from sirenscope.streaming import jobs
from tests.compare import compare


def _split(source: str, target: str, prefix: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in row order; return their paths."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture
def incident_files(sf_small, scratch):
    return _split(os.path.join(sf_small, "incidents.parquet"), os.path.join(scratch, "split"), "incidents", 6)


def _two_runs(start, files, scratch):
    """Run a job on the first half of the files, stop, deliver the rest, restart, then run once more idle."""
    inbox = os.path.join(scratch, "inbox")
    _arrive(files[:3], inbox)
    start(inbox)
    _arrive(files[3:], inbox)
    start(inbox)
    start(inbox)


def test_dedup_restarts_without_loss_or_repeat(spark, sf_small, scratch, incident_files):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def start(inbox):
        jobs.deduplicate_versions(jobs.read_stream(spark, inbox, INCIDENTS, max_files=2), out, ckpt)

    _two_runs(start, incident_files, scratch)
    compare(spark.read.schema(INCIDENTS).parquet(out), sf_small, reference_sql("stream_incident_dedup"))


def test_daily_means_restart_and_replay(spark, sf_small, scratch, incident_files):
    out, ckpt = os.path.join(scratch, "partials"), os.path.join(scratch, "ckpt")

    def start(inbox):
        jobs.running_daily_response(jobs.read_stream(spark, inbox, INCIDENTS, max_files=1), out, ckpt)

    _two_runs(start, incident_files, scratch)
    compare(jobs.daily_response_table(spark, out), sf_small, reference_sql("stream_response_by_day"))
    # A micro-batch replayed after a failure rewrites its own folder only.
    replay = jobs._partials_writer(jobs._daily_partials, out)
    replay(spark.read.parquet(incident_files[0]), 0)
    compare(jobs.daily_response_table(spark, out), sf_small, reference_sql("stream_response_by_day"))


def test_speed_windows_restart(spark, sf_small, scratch):
    files = _split(os.path.join(sf_small, "traffic.parquet"), os.path.join(scratch, "split"), "traffic", 5)
    out, ckpt = os.path.join(scratch, "partials"), os.path.join(scratch, "ckpt")

    def start(inbox):
        jobs.running_speed_windows(jobs.read_stream(spark, inbox, TRAFFIC, max_files=1), out, ckpt)

    _two_runs(start, files, scratch)
    compare(jobs.speed_window_table(spark, out), sf_small, reference_sql("stream_traffic_windows"))


def test_nearest_matching_with_both_streams(spark, sf_small, scratch, incident_files):
    traffic_files = _split(os.path.join(sf_small, "traffic.parquet"), os.path.join(scratch, "tsplit"), "traffic", 4)
    out, ckpt = os.path.join(scratch, "pairs"), os.path.join(scratch, "ckpt")
    inc_box, tr_box = os.path.join(scratch, "inc"), os.path.join(scratch, "tr")
    # Readings arrive after their incidents for the second half of the run.
    _arrive(incident_files, inc_box)
    _arrive(traffic_files[:2], tr_box)

    def start():
        jobs.match_nearby_readings(
            jobs.read_stream(spark, inc_box, INCIDENTS, max_files=2),
            jobs.read_stream(spark, tr_box, TRAFFIC, max_files=1),
            out,
            ckpt,
        )

    start()
    _arrive(traffic_files[2:], tr_box)
    start()
    compare(jobs.nearest_match_table(spark, out), sf_small, reference_sql("stream_incident_traffic_nearest"))


def test_stored_rows_stand_in_for_streaming_state(spark, scratch):
    """Made-up rows: the reading comes a batch before its incident, and that batch is tried twice."""
    incidents = spark.sql("select 1L incident_id, timestamp_seconds(0) load_time, timestamp_seconds(1000) time_utc, 5L XDSegID, 1D response_time_sec")
    readings = spark.sql("select 5L xd_id, timestamp_seconds(900) measurement_tstamp, 30D speed, 0.5D congestion")
    inboxes = {"inc": incidents, "tr": readings}
    for inbox, rows in inboxes.items():
        rows.limit(0).write.parquet(f"{scratch}/{inbox}")

    def start():
        streams = [jobs.read_stream(spark, f"{scratch}/{inbox}", rows.schema) for inbox, rows in inboxes.items()]
        jobs.match_nearby_readings(*streams, f"{scratch}/out", f"{scratch}/ckpt")

    for inbox in ("tr", "inc"):
        inboxes[inbox].write.mode("append").parquet(f"{scratch}/{inbox}")
        start()
    assert not os.path.exists(f"{scratch}/ckpt/state")
    assert [(r.incident_id, r.delta_sec) for r in jobs.nearest_match_table(spark, f"{scratch}/out").collect()] == [(1, -100)]
    last = spark.read.parquet(f"{scratch}/out/finished").agg({"batch": "max"}).first()[0]
    again = incidents.selectExpr("struct(incident_id, load_time, time_utc, XDSegID) incident")
    again = again.unionByName(readings.selectExpr("struct(*) reading").limit(0), allowMissingColumns=True)
    jobs._pairs_writer(f"{scratch}/out", 300, None)(again, last)
    assert jobs.read_partials(spark, f"{scratch}/out", "pairs").count() == 1


def test_window_bounds_do_not_follow_the_session_zone(spark, sf_small, scratch, incident_files):
    out, ckpt = os.path.join(scratch, "partials"), os.path.join(scratch, "ckpt")
    inbox = os.path.join(scratch, "inbox")
    _arrive(incident_files, inbox)
    jobs.running_daily_response(jobs.read_stream(spark, inbox, INCIDENTS), out, ckpt)
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        rows = jobs.daily_response_table(spark, out).selectExpr(
            "unix_seconds(window_end) - unix_seconds(window_start) AS span", "unix_seconds(window_start) % 86400 AS off"
        ).distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert [(r.span, r.off) for r in rows] == [(86400, 0)]


def test_tables_stored_as_folders_stream_too(spark, sf_small, scratch):
    from sirenscope.plans.streams import stream_incident_dedup

    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(sf_small, "incidents.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "incidents.parquet")
    )
    compare(stream_incident_dedup(spark, folder), sf_small, reference_sql("stream_incident_dedup"))
    compare(stream_incident_dedup(spark, sf_small), sf_small, reference_sql("stream_incident_dedup"))


def test_nearest_matching_with_a_watermark(spark, sf_small, scratch, incident_files):
    traffic_files = _split(os.path.join(sf_small, "traffic.parquet"), os.path.join(scratch, "tsplit"), "traffic", 3)
    out, ckpt = os.path.join(scratch, "pairs"), os.path.join(scratch, "ckpt")
    inc_box, tr_box = os.path.join(scratch, "inc"), os.path.join(scratch, "tr")
    _arrive(incident_files, inc_box)
    _arrive(traffic_files, tr_box)
    # A watermark wider than the whole year keeps every pair joinable.
    jobs.match_nearby_readings(
        jobs.read_stream(spark, inc_box, INCIDENTS, max_files=3),
        jobs.read_stream(spark, tr_box, TRAFFIC, max_files=1),
        out,
        ckpt,
        watermark="400 days",
    )
    compare(jobs.nearest_match_table(spark, out), sf_small, reference_sql("stream_incident_traffic_nearest"))


def test_leftovers_of_an_unfinished_run_do_not_count(spark, scratch):
    """Made-up leftovers of a crash: a run with few rows that sorts first and was never finished."""
    out = f"{scratch}/partials_table"
    rows = spark.range(5).selectExpr("id as XDSegID", "1 as n_rows")
    jobs._partials_writer(lambda batch: batch, out)(rows, 0)
    rows.limit(1).write.parquet(f"{out}/partials/batch=0/run=0")
    assert jobs.read_partials(spark, out).count() == 5
