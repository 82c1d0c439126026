"""SQL statements of what some jobs return, gathered from beside the jobs' code.

Each statement reads the tables under their own names (``labeled_lines``,
``id_requests``, ``message_store``, ...), registered as views, in DuckDB's dialect.
Queries whose rules plain SQL cannot state exactly (strict JSON, segmentation, SimHash,
iterative fits) have no statement.
"""

from __future__ import annotations

from .basic_jobs import FILTER_THRESHOLD_SQL, PROJECT_SCALED_SQL
from .load_jobs import STORE_GET_SQL
from .point_jobs import COUNT_EXAMPLES_SQL, SCAN_LABELED_POINTS_SQL, SCAN_VECTORS_SQL

ORACLE_SQL: dict[str, str] = {
    "store_get": STORE_GET_SQL,
    "scan_vectors": SCAN_VECTORS_SQL,
    "scan_labeled_points": SCAN_LABELED_POINTS_SQL,
    "count_examples": COUNT_EXAMPLES_SQL,
    "project_scaled": PROJECT_SCALED_SQL,
    "filter_threshold": FILTER_THRESHOLD_SQL,
}
