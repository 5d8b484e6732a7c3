"""Window counts and sessions from streaming state, and the folders that a stream's outputs lie in."""

from datetime import datetime, timedelta
from termgrove.streaming.log_state import LogReports, first_seen
from termgrove.streaming.query_log import LOG_SCHEMA, log_stream, start

T = datetime(2026, 3, 1, 23, 30)


def run_in_parts(spark, work, parts, **options):
    """Each part arrives after the stream was stopped and started again."""
    for rows in parts:
        log = [(i, T + timedelta(minutes=m), T + timedelta(minutes=m, hours=late), user, "q") for i, m, late, user in rows]
        spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(work / "in"))
        reports = LogReports(spark, str(work / "state"))
        start(first_seen(log_stream(spark, str(work / "in")), **options), reports, str(work / "checkpoint")).awaitTermination()
    return reports


def test_late_rows_update_their_windows_and_sessions(spark, tmp_path):
    parts = [
        [(1, 0, 0, 7), (2, 5, 0, 7), (3, 9, 0, None), (1, 0, 0, 7)],
        [(4, 65, 0, 7), (5, 300, 0, 8), (2, 5, 0, 7)],
        [(6, 35, 47, 7), (7, 1, 47, 9)],  # joins the two sessions of user 7 over midnight
        [(8, 2, 900, 7), (7, 1, 47, 9), (9, 331, 0, 8)],
    ]
    for name, options in {"all": {}, "bounded": {"keep_for": "2000 hours"}}.items():
        reports = run_in_parts(spark, tmp_path / name, parts, **options)
        minutes = lambda t: int((t - T).total_seconds() // 60)
        windows = {minutes(r.window_start): (r.n_queries, r.n_users) for r in reports.volume_windows().collect()}
        assert windows == {0: (5, 2), 30: (1, 1), 60: (1, 1), 300: (1, 1), 330: (1, 1)}
        sessions = sorted((r.user_id, minutes(r.session_start), minutes(r.session_end), r.n_queries) for r in reports.sessions().collect())
        assert sessions == [(7, 0, 65, 5), (8, 300, 300, 1), (8, 331, 331, 1), (9, 1, 1, 1)]
