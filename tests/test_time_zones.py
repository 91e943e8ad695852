"""Day counts do not depend on the session time zone (made-up file keys and landing times)."""

from datetime import datetime, timezone

from compoundry.plans.data_quality import late_files


def test_late_files_ignore_the_session_time_zone(spark):
    rows = [
        ("raw/2026/03/01/lab-01/p1.csv", 1, datetime(2026, 3, 4, 0, 30, tzinfo=timezone.utc)),  # 3 days, 30 minutes
        ("raw/2026/03/01/lab-01/p2.csv", 1, datetime(2026, 3, 3, 23, 59, tzinfo=timezone.utc)),  # under 3 days
        ("raw/2026/02/30/lab-01/p3.csv", 1, datetime(2026, 4, 1, tzinfo=timezone.utc)),  # no such date
        ("raw/inbox/p4.csv", 1, datetime(2026, 4, 1, tzinfo=timezone.utc)),  # no date in the key
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame(rows, "src_file string, src_line long, landed_at timestamp")
            results.append([(r["src_file"], str(r["batch_date"]), r["days_late"], r["n_rows"]) for r in late_files(df).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == [("raw/2026/03/01/lab-01/p1.csv", "2026-03-01", 3, 1)]
    assert results[1] == results[0] and results[2] == results[0]
