"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from tierlake.functions import sql
from tierlake.sources.sql import (
    VALID_PAGES,
    PLANNED_RUNS,
    RESPONSES,
    build_array_elements_sql,
)

RESPONSE_RECORDS = f"""
SELECT run_id, page, element_no, fetched_at, id, brewery_type, country,
       {sql.parse_decimal("longitude")} AS longitude, {sql.parse_decimal("latitude")} AS latitude
FROM {build_array_elements_sql(RESPONSES)} WHERE http_status = 200 AND is_object
"""

LATEST_RECORD_PER_ID = (
    f"SELECT {sql.CURATED_COLUMNS}, fetched_at AS updated_at FROM {sql.LATEST}"
)

ID_COUNTS_BY_LATEST_GROUP = sql.summary_counts(sql.LATEST)

VIOLATIONS_PER_HOUR = f"""
SELECT {sql.utc_hour("fetched_at")} AS window_start, count(*) FILTER (NOT late) AS checked,
       count(*) FILTER (NOT late AND {sql.filled("id")} IS NULL) AS no_id,
       count(*) FILTER (NOT late AND {sql.filled("brewery_type")} IS NULL) AS no_type,
       count(*) FILTER (NOT late AND {sql.filled("country")} IS NULL) AS no_country,
       count(*) FILTER (NOT late AND ({sql.parse_decimal("longitude")} IS NULL
                                      OR {sql.parse_decimal("latitude")} IS NULL)) AS no_position,
       count(*) FILTER (late) AS late_count
FROM (SELECT *, landed_at > fetched_at + INTERVAL 60 MINUTE AS late FROM {sql.DEDUPLICATED_ARCHIVE}) GROUP BY 1
"""

RUNS_COMPLETED_IN_TIME = f"""
SELECT r.run_id, r.due_pages, count(page) AS good_pages,
       CASE WHEN r.due_pages IS NULL THEN 'no_total' WHEN count(page) = r.due_pages THEN 'complete'
            ELSE 'incomplete' END AS status,
       CASE WHEN count(page) = r.due_pages THEN coalesce(max(fetched_at), r.started_at) END
           AS completed_at
FROM {PLANNED_RUNS} r LEFT JOIN {VALID_PAGES} p ON p.run_id = r.run_id
    AND fetched_at BETWEEN r.started_at AND r.started_at + INTERVAL 60 MINUTE
GROUP BY r.run_id, r.due_pages, r.started_at
"""
