"""Reports that replay a table as a stream read it as one file and as a folder of part files."""

import pyarrow.parquet as pq
import pytest

from lendspark.plans import dashboard, streams
from tests.compare import diff_multisets
from tests.rows import applications, event, messages

REPORTS = [
    dashboard.dashboard_csv_files,
    streams.loan_events_stream_job,
    streams.flat_events_csv_export,
    streams.stream_customer_sessions,
    streams.stream_decision_counts_hourly,
    streams.stream_dedup_by_application,
    streams.stream_document_status_counts,
    streams.stream_late_event_alerts,
    streams.stream_overdue_review_alerts,
    streams.stream_running_totals_by_region,
    streams.stream_upsert_latest_events,
    streams.stream_watermarked_window_counts,
]


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """Two table folders with the same invented rows: single files, and folders of three parts."""
    whole, parts = (tmp_path_factory.mktemp(name) for name in ("whole", "parts"))
    tables = {
        "applications": applications(spark, {"decision_status": "manual_review"}, {"application_id": "app_2"},
                                     {"application_id": "app_3", "event_time": "2026-05-09 10:00:00"}),
        "loan_messages": messages(spark, [event("loan_1"), event("loan_2"),
                                          event("loan_3", submitted_at="2026-05-02T11:00:00Z")]),
    }
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), whole / f"{name}.parquet")
        rows.repartition(3).write.parquet(str(parts / f"{name}.parquet"))
    return str(whole), str(parts)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_tables_in_parts_give_the_same_report(spark, layouts, report):
    whole, parts = ([tuple(r) for r in rows.drop("processed_at", "size_mib").collect()]
                    for rows in (report(spark, folder) for folder in layouts))
    assert whole
    assert not diff_multisets(parts, whole)
