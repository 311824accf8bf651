import datetime
import time

from opsgraph import schemas
from opsgraph.streaming import billing, ingest, project_hours, runner
from opsgraph.operators import cleaning

D1, D2, D3 = datetime.date(2021, 3, 1), datetime.date(2021, 3, 3), datetime.date(2021, 3, 9)


def land(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_billing_totals_survive_a_restart(spark, tmp_path):
    landing, ckpt, out = (str(tmp_path / n) for n in ("landing", "ckpt", "out"))
    land(spark, landing, [("A", 1, "$10.00", D1), ("A", 1, "$10.00", D1), ("B", 2, "N/A", D2)], schemas.INVOICES)
    land(spark, landing, [("A", 1, "$10.00", D1), ("A", 2, "$1,000", D2), (None, 3, "$5", D3)], schemas.INVOICES)
    stream = runner.export_stream(spark, landing, schemas.INVOICES)
    query = runner.run_foreach_batch(
        billing.billing_totals(stream), ckpt,
        lambda df, _id: df.write.mode("overwrite").parquet(out),
        output_mode="complete", available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    land(spark, landing, [("B", 2, "$2", D2)], schemas.INVOICES)
    runner.run_complete(billing.billing_totals(runner.export_stream(spark, landing, schemas.INVOICES)), ckpt, out)
    got = {r.Customer_Name: r.Total_Amount for r in spark.read.parquet(out).collect()}
    assert got == {"A": 1010.0, "B": 2.0, None: 5.0}


def test_weekly_billing_counts_late_rows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [("A", 1, "$10", D3)], schemas.INVOICES)
    land(spark, landing, [("A", 2, "$1", D1), ("A", 3, "$2", D2), ("A", 3, "$2", D2)], schemas.INVOICES)
    out = str(tmp_path / "out")
    runner.run_complete(billing.weekly_billing(runner.export_stream(spark, landing, schemas.INVOICES)),
                        str(tmp_path / "ckpt"), out)
    got = sorted((r.week_start, r.invoices, r.Total_Amount) for r in spark.read.parquet(out).collect())
    assert got == [(datetime.date(2021, 3, 1), 2, 3.0), (datetime.date(2021, 3, 8), 1, 10.0)]


def test_late_weekly_billing_drops_rows_after_their_week_closed(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [("A", 1, "$1", D1)], schemas.INVOICES)
    land(spark, landing, [("A", 2, "$5", datetime.date(2021, 6, 1))], schemas.INVOICES)
    land(spark, landing, [("A", 5, "$3", datetime.date(2021, 6, 2))], schemas.INVOICES)
    land(spark, landing, [("A", 3, "$7", D2), ("A", 4, "$9", datetime.date(2021, 7, 1))], schemas.INVOICES)
    out = str(tmp_path / "out")
    runner.run_append(billing.late_weekly_billing(runner.export_stream(spark, landing, schemas.INVOICES, max_files_per_trigger=1),
                                                  "7 days"), str(tmp_path / "ckpt"), out)
    got = sorted((r.week_start, r.invoices, r.Total_Amount) for r in spark.read.parquet(out).collect())
    assert (datetime.date(2021, 3, 1), 1, 1.0) in got
    assert all(week != datetime.date(2021, 3, 1) or n == 1 for week, n, _ in got)


def test_project_hours_stream_matches_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = [("e", "P", "C", 1.0), ("e", "P", "C", 1.0), ("f", "Q", "C", 2.0)]
    land(spark, landing, rows[:2], schemas.TIME_ENTRIES)
    land(spark, landing, rows[1:], schemas.TIME_ENTRIES)
    projects = cleaning.clean_projects(spark.createDataFrame(
        [("P", "C", 1.0, None), ("P", "C", 2.0, 2.0), ("Q", "X", 0.0, 0.0)], schemas.PROJECTS))
    out = str(tmp_path / "out")
    runner.run_append(project_hours.streaming_project_hours(
        runner.export_stream(spark, landing, schemas.TIME_ENTRIES), projects), str(tmp_path / "ckpt"), out)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("P", "C", 1.0, 0.0, "e", 1.0), ("P", "C", 2.0, 2.0, "e", 1.0)]


def test_invoice_ingest_quarantines_and_is_exactly_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, [("A", 1, "$1,000", D1), ("A", 1, "($5.00)", D1), ("A", 1, "$1,000", D1)], schemas.INVOICES)
    land(spark, landing, [("A", 1, "$1,000", D1), ("B", 2, "", D2), ("B", 2, None, D2)], schemas.INVOICES)
    dirs = [str(tmp_path / n) for n in ("ckpt", "table", "quarantine")]
    ingest.ingest_invoices(spark, landing, *dirs)
    ingest.ingest_invoices(spark, landing, *dirs)
    table = sorted((r.Customer_Name, str(r.Amount)) for r in ingest.read_ingested(spark, dirs[1]).collect())
    assert len(table) == 4
    bad = sorted(r.Amount for r in ingest.read_quarantine(spark, dirs[2]).collect())
    assert bad == ["", "($5.00)"]


def test_week_start_ignores_the_session_time_zone(spark, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = spark.createDataFrame([(datetime.date(2021, 3, d),) for d in range(1, 8)], "Date date")
            assert {r[0] for r in days.select(billing.week_start()).collect()} == {datetime.date(2021, 3, 1)}
            landing = str(tmp_path / f"landing-{zone.replace('/', '-')}")
            land(spark, landing, [("A", 1, "$1", datetime.date(2021, 3, 7))], schemas.INVOICES)
            land(spark, landing, [("A", 2, "$1", datetime.date(2021, 6, 1))], schemas.INVOICES)
            land(spark, landing, [("A", 3, "$1", datetime.date(2021, 7, 1))], schemas.INVOICES)
            out = str(tmp_path / f"out-{zone.replace('/', '-')}")
            runner.run_append(billing.late_weekly_billing(
                runner.export_stream(spark, landing, schemas.INVOICES, max_files_per_trigger=1), "7 days"),
                str(tmp_path / f"ckpt-{zone.replace('/', '-')}"), out)
            weeks = {r.week_start for r in spark.read.parquet(out).collect()}
            assert datetime.date(2021, 3, 1) in weeks
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
