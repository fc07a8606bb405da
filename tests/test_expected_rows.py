"""Reports, streams and state tables against SQL over the input tables.

The views ``verdict``, ``summary`` and ``report`` come from the reference SQL of the queries that judge
files and runs. ``consumed`` follows from them: a passing file is consumed by the first passed run from its own on.
"""

import pytest

from orderlake.contracts import ORDER_COLUMNS, PRODUCT_COLUMNS
from orderlake.jobs import run_jobs, schedule_jobs, stream_jobs, validation_jobs
from tests.helpers import SQL_DIR, duck

ORDER = ", ".join(ORDER_COLUMNS)
VIEWS = {"verdict": "file_verdict", "summary": "feed_summary", "report": "validation_run"}
CONSUMED = """
CREATE TABLE consumed AS
SELECT v.file AS file_name, v.feed, min(r.event_id::BIGINT) AS run
FROM verdict v JOIN feed_files f ON f.file_name = v.file JOIN report r ON r.validated_status AND r.event_id::BIGINT >= f.batch_id
WHERE v.status = 'passed' GROUP BY ALL"""

EXPECTED = {
    stream_jobs.landing_arrivals_stream: """
        SELECT batch_id, feed, count(*) AS objects, count(*) FILTER (suffix(file_name, '.csv')) AS csv_files,
               count(*) FILTER (bytes = 0) AS empty, sum(bytes) AS bytes, max(modified_at) AS last_modified
        FROM feed_files GROUP BY ALL""",
    stream_jobs.streaming_daily_revenue: """
        SELECT created_at::DATE AS order_date, count(*) AS items, sum(sale_price) AS revenue
        FROM order_items WHERE created_at IS NOT NULL AND file_name IN (SELECT file FROM verdict WHERE status = 'passed')
        GROUP BY 1""",
    stream_jobs.validation_stream: "SELECT * FROM verdict",
    run_jobs.scan_or_empty: f"SELECT {ORDER} FROM pending_orders",
    run_jobs.state_overwrite: f"""
        SELECT * FROM (SELECT {ORDER} FROM shop_orders UNION SELECT {ORDER} FROM pending_orders)
        WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)""",
    run_jobs.dimension_bootstrap: f"""
        SELECT {", ".join(PRODUCT_COLUMNS)} FROM products JOIN consumed USING (file_name)
        WHERE run = (SELECT min(run) FROM consumed WHERE feed = 'products')""",
    run_jobs.affected_dates: """
        WITH o AS (SELECT run, order_id, created_at::DATE AS d FROM shop_orders JOIN consumed USING (file_name)),
             i AS (SELECT run, order_id, created_at::DATE AS d FROM order_items JOIN consumed USING (file_name)),
             known AS (FROM o UNION ALL SELECT 0, order_id, created_at::DATE FROM pending_orders)
        SELECT run AS batch_id, d AS order_date FROM (
            SELECT run, d FROM o UNION SELECT run, d FROM i
            UNION SELECT i.run, k.d FROM i JOIN known k ON k.order_id = i.order_id AND k.run <= i.run)
        WHERE d IS NOT NULL""",
    validation_jobs.feed_presence: """
        WITH first AS (SELECT min(batch_id) AS run FROM summary WHERE file_type = 'products' AND number_validated > 0)
        SELECT batch_id, file_type AS feed, total_files AS files,
               total_files > 0 OR (file_type = 'products' AND coalesce(batch_id > first.run, false)) AS present,
               CASE WHEN total_files > 0 THEN 'files'
                    WHEN file_type = 'products' AND batch_id > first.run THEN 'table' END AS source
        FROM summary, first""",
    validation_jobs.validation_report: """
        SELECT batch_id::VARCHAR AS event_id, bool_and(validation_success) AS validated_status,
               list({'file_type': file_type, 'total_files': total_files, 'number_validated': number_validated,
                     'files_failed_to_validate': files_failed_to_validate, 'validation_success': validation_success}
                    ORDER BY list_position(['products', 'orders', 'order_items'], file_type)) AS summary
        FROM summary GROUP BY batch_id""",
    schedule_jobs.report_sink: "SELECT * FROM report",
    schedule_jobs.report_scan: """
        SELECT event_id, validated_status,
               list_sum(list_transform(summary, lambda s: len(s.files_failed_to_validate))) AS failed_files FROM report""",
}


@pytest.fixture(scope="module")
def connections():
    return {}


def connected(connections, data_dir):
    if data_dir not in connections:
        con = connections[data_dir] = duck(data_dir)
        for view, name in VIEWS.items():
            con.execute(f"CREATE TABLE {view} AS SELECT * FROM ({(SQL_DIR / f'{name}.sql').read_text()})")
        con.execute(CONSUMED)
    return connections[data_dir]


def test_missing_state_is_an_empty_table(spark, tmp_path):
    empty = run_jobs.scan_or_empty(spark, str(tmp_path))
    assert empty.columns == ORDER_COLUMNS and empty.count() == 0
