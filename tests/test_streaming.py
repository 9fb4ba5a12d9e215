"""Count rows that arrive in pieces: re-sent rows count once, later uploads replace earlier ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadre.streaming import jobs

SCHEMA = (
    "batch_id string, file_name string, upload_id long, row_no long, site string, venue string, "
    "item_type string, qty string, reported_at string, received_at string"
)


def _land(spark, landing, rows):
    made = [("b", "ASC - INSTRUMENTOS.xlsx", u, n, site, "IE 1", None, qty, None, f"2026-03-01 10:0{minute}:00") for u, n, site, qty, minute in rows]
    df = spark.createDataFrame(made, SCHEMA)
    df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("reported_at", "received_at")})
    df.repartition(2).write.mode("append").parquet(landing)
    return df.schema


def test_totals_take_first_copies_and_latest_uploads(spark, tmp_path):
    landing, checkpoint, out = (str(tmp_path / d) for d in ("landing", "checkpoint", "out"))

    def totals():
        return {r.site: (r.qty_total, r.n_rows) for r in jobs.streaming_inventory_totals(spark, landing, schema, checkpoint, out).collect()}

    schema = _land(spark, landing, [(1, 2, "LIMA", "9", 1), (1, 2, "LIMA", "5", 0), (1, 3, " LIMA", "1", 0), (1, 4, None, "7", 0)])
    assert totals() == {"LIMA": (6.0, 2)}
    _land(spark, landing, [(1, 2, "LIMA", "8", 3), (1, 5, "CUSCO", "s/d", 3)])
    assert totals() == {"LIMA": (6.0, 2), "CUSCO": (0.0, 1)}
    _land(spark, landing, [(2, 2, "PUNO", "4", 4)])
    assert totals() == {"PUNO": (4.0, 1)}


def test_each_row_passes_once_as_its_first_copy(spark, tmp_path):
    landing, checkpoint, out = (str(tmp_path / d) for d in ("landing", "checkpoint", "out"))

    def passed():
        return sorted((r.upload_id, r.row_no, r.site, r.qty) for r in jobs.streaming_dedup_rows(spark, landing, schema, checkpoint, out).collect())

    schema = _land(spark, landing, [(1, 2, "A", "9", 1), (1, 2, "B", "5", 0), (1, 2, "B", "5", 0), (1, 9000, None, None, 0)])
    assert passed() == [(1, 2, "B", "5"), (1, 9000, None, None)]
    _land(spark, landing, [(1, 2, "C", "1", 2), (2, 2, "D", "2", 2), (1, 3, "E", "3", 2)])
    assert passed() == [(1, 2, "B", "5"), (1, 3, "E", "3"), (1, 9000, None, None), (2, 2, "D", "2")]
    assert passed() == [(1, 2, "B", "5"), (1, 3, "E", "3"), (1, 9000, None, None), (2, 2, "D", "2")]


def test_attendance_follows_the_latest_upload(spark, tmp_path):
    landing, checkpoint, out = (str(tmp_path / d) for d in ("landing", "checkpoint", "out"))
    plan = spark.createDataFrame([("b", 2, None, "LIMA", None, "1", None)], "batch_id string, row_no long, cell_a string, site string, cell_c string, control string, cell_e string")
    columns = "batch_id string, file_name string, upload_id long, row_no long, site string, registered string, at_venue string, in_room string, inconsistencies string, reported_at timestamp_ntz"

    def report(rows):
        df = spark.createDataFrame([("b", "ASC - POSTULANTES.xlsx", u, n, "LIMA", x, "2", "1", "1", None) for u, n, x in rows], columns)
        df.write.mode("append").parquet(landing)
        (row,) = jobs.streaming_attendance_report(spark, landing, df.schema, plan, checkpoint, out).collect()
        return row.asc_registered, row.total_at_venue, row.control_check

    assert report([(1, 3, "10"), (1, 3, "10"), (1, 4, "5")]) == (15, 4, "ERR")
    assert report([(1, 3, "10"), (1, 5, "1")]) == (16, 6, "ERR")
    assert report([(2, 3, "7")]) == (7, 2, "OK")


def test_hourly_counts_do_not_depend_on_the_time_zone(spark, tmp_path):
    # A night on which clocks go forward from 02:00 to 03:00 in the session's zone.
    rows = [("02:10", "02:30:10"), ("02:50", "02:30:20"), ("00:45", "02:30:30"), ("00:55", "03:30:00")]
    made = [("b", "f", 1, n, "s", "v", None, "1", f"2026-03-29 {reported}:00", f"2026-03-29 {received}") for n, (reported, received) in enumerate(rows)]
    df = spark.createDataFrame(made, SCHEMA).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("reported_at", "received_at")})
    before = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    for zone in ("UTC", "Europe/Madrid"):
        df.write.parquet(str(tmp_path / zone / "landing"))
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = jobs.hourly_receipts_watermark(spark, *(x if i == 1 else str(tmp_path / zone / x) for i, x in enumerate(("landing", df.schema, "checkpoint", "out"))))
            counts.append(sorted((str(r.window_start), r.n_rows) for r in got.collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    # The third row was reported 2:05 before the latest one known by then, the fourth 1:55 before it.
    assert counts[0] == counts[1] == [("2026-03-29 00:00:00", 1), ("2026-03-29 02:00:00", 2)]
