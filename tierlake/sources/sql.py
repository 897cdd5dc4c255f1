"""DuckDB reference SQL for the expected results of the source and sink queries."""

from tierlake.functions import sql

PLANNED_RUNS = f"""(
    SELECT *, (announced + 199) // 200 AS due_pages FROM (
        SELECT run_id, feed_id, run_date, started_at,
               CASE WHEN http_status = 200 AND regexp_full_match(total, '[0-9]+')
                    THEN try_cast(total AS BIGINT) END AS announced
        FROM (SELECT *, {sql.parse_json("body")} ->> '$.total' AS total FROM feed_runs)))"""

RESPONSES = f"""(
    SELECT *, CASE WHEN http_status = 200 THEN len({sql.json_array_elements("body")}) END AS record_count
    FROM (SELECT DISTINCT * FROM feed_pages))"""

VALID_PAGES = f"""(
    SELECT * FROM {RESPONSES} p JOIN {PLANNED_RUNS} r USING (run_id)
    WHERE record_count > 0 AND page BETWEEN 1 AND due_pages)"""

_ELEMENT_FIELD_PROJECTIONS = ", ".join(
    f"element ->> '$.{name}' AS {name}" for name in sql.FIELDS
)


def build_array_elements_sql(relation: str) -> str:
    """Build SQL returning one row per array element, with `element_no`, `is_object` and fields."""
    return f"""(
        SELECT * EXCLUDE (items), json_type(element) = 'OBJECT' AS is_object, {_ELEMENT_FIELD_PROJECTIONS}
        FROM (SELECT * REPLACE (NULL AS items), unnest(items) AS element,
                     generate_subscripts(items, 1)::INT AS element_no
              FROM (SELECT * EXCLUDE (body), {sql.json_array_elements("body")} AS items FROM {relation})))"""


def build_json_records_sql(relation: str) -> str:
    """Build SQL that parses JSON files. Invalid or non-object content yields one all-null row."""
    return f"""(
        SELECT {_ELEMENT_FIELD_PROJECTIONS} FROM (
            SELECT unnest(CASE
                WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
                WHEN len(list_filter(items, lambda e: json_type(e) <> 'OBJECT')) = 0 THEN items
                ELSE ['{{}}'::JSON] END) AS element
            FROM (SELECT {sql.parse_json("body")} AS parsed, {sql.json_array_elements("body")} AS items
                  FROM {relation} WHERE regexp_matches(body, '\\S'))))"""


PAGE_STATUSES = f"""
SELECT run_id, page, feed_id,
       CASE WHEN record_count > 0 THEN 'ok' WHEN record_count = 0 THEN 'empty'
            ELSE 'failed' END AS status,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status <> 200 THEN 'http' WHEN record_count IS NULL THEN 'bad_body'
       END AS reason,
       record_count
FROM (SELECT run_id, feed_id, unnest(range(1, due_pages + 1))::INT AS page FROM {PLANNED_RUNS})
LEFT JOIN {RESPONSES} USING (run_id, page)
"""

PAGES_PER_STATUS = f"""
SELECT status, reason, count(*) AS page_count
FROM (SELECT status, reason FROM ({PAGE_STATUSES})
      UNION ALL SELECT 'failed', 'no_total' FROM {PLANNED_RUNS} WHERE announced IS NULL)
GROUP BY 1, 2
"""

FILE_CHECKSUMS = """
SELECT feed_id, page, strlen(body) AS byte_count,
       md5(translate(body, chr(10) || chr(13), chr(9) || chr(9))) AS checksum
FROM raw_files
"""

RAW_FOLDER_RECORDS = f"SELECT * FROM {build_json_records_sql('raw_files')}"

CURATED_ROWS = "SELECT * FROM stored_breweries"

CURATED_ROWS_BY_COUNTRY = f"SELECT * FROM {sql.STORED}"

QUALITY_LOG_ROWS = "SELECT * FROM quality_log"
