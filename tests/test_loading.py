"""Store listing and attempt-log jobs on made-up keys, sizes and attempts."""

from datetime import datetime

from compoundry.plans.loading import file_load_status, files_pending_load, landing_reconciliation

T = datetime(2026, 1, 1)


def _listing(spark):
    rows = [
        ("raw/2026/01/01/lab-01/a.csv", 10), ("raw/inbox/Ä b.CSV", 5), ("raw/2026/01/01/lab-01/_SUCCESS", 0),
        ("raw/2026/01/01/lab-01/.a.csv.tmp", 3), ("raw/2026/01/02/lab-02/empty.csv", 0), ("raw/2026/01/02/lab-02/b.csv", 7),
    ]
    return spark.createDataFrame([(k, s, T, "0" * 16) for k, s in rows], "object_key string, size_bytes long, modified_at timestamp, etag string")


def _log(spark):
    rows = [
        (1, "raw/2026/01/01/lab-01/a.csv", datetime(2026, 1, 2), None, "started"),
        (2, "raw/2026/01/01/lab-01/a.csv", datetime(2026, 1, 3), datetime(2026, 1, 3, 1), "done"),
        (2, "raw/2026/01/01/lab-01/a.csv", datetime(2026, 1, 3), datetime(2026, 1, 3, 1), "done"),  # repeated record
        (3, "raw/2026/01/02/lab-02/b.csv", datetime(2026, 1, 4), datetime(2026, 1, 4, 1), "failed"),
        (4, "raw/2026/01/02/lab-02/b.csv", datetime(2026, 1, 4), None, "started"),
    ]
    return spark.createDataFrame(rows, "run_id long, object_key string, started_at timestamp, ended_at timestamp, status string")


def test_pending_files_and_their_history(spark):
    got = {r["object_key"]: (r["n_attempts"], r["last_status"]) for r in files_pending_load(_listing(spark), _log(spark)).collect()}
    assert got == {"raw/inbox/Ä b.CSV": (0, None), "raw/2026/01/02/lab-02/b.csv": (2, "started")}


def test_load_status_counts_repeated_records_once(spark):
    got = {r["object_key"]: r for r in file_load_status(_log(spark)).collect()}
    a = got["raw/2026/01/01/lab-01/a.csv"]
    assert (a["n_attempts"], a["n_done"], a["n_unfinished"], a["last_status"], a["loaded"]) == (2, 1, 1, "done", True)
    b = got["raw/2026/01/02/lab-02/b.csv"]
    assert (b["n_failed"], b["last_status"], b["loaded"], b["last_ended_at"]) == (1, "started", False, datetime(2026, 1, 4, 1))


def test_reconciliation_statuses(spark):
    landed = spark.createDataFrame(
        [("raw/2026/01/01/lab-01/a.csv", 1), ("raw/2026/01/01/lab-01/a.csv", 1), ("raw/2026/01/01/lab-01/a.csv", 2),
         ("raw/2026/01/05/lab-03/gone.csv", 1)],
        "src_file string, src_line long",
    )
    got = {r["object_key"]: (r["size_bytes"], r["n_rows"], r["status"]) for r in landing_reconciliation(_listing(spark), landed).collect()}
    assert got == {
        "raw/2026/01/01/lab-01/a.csv": (10, 2, "ok"),
        "raw/inbox/Ä b.CSV": (5, 0, "no_rows"),
        "raw/2026/01/02/lab-02/empty.csv": (0, 0, "no_rows"),
        "raw/2026/01/02/lab-02/b.csv": (7, 0, "no_rows"),
        "raw/2026/01/05/lab-03/gone.csv": (None, 1, "not_listed"),
    }
