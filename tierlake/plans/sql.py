"""Expected outputs of the lake's jobs, expressed in DuckDB SQL."""

from tierlake.functions import sql
from tierlake.operators.sql import IDS_PER_GROUP
from tierlake.quality.sql import GATE_OUTCOMES, RESULTS_OF_ALL_CHECKS
from tierlake.sources.sql import (
    VALID_PAGES,
    PLANNED_RUNS,
    build_array_elements_sql,
    build_json_records_sql,
)

_EXISTING_FILES = "(SELECT feed_id, page, NULL::BIGINT AS run_id, body FROM raw_files)"
_INVENTORY = (
    f"feed_id, page, run_id, len({sql.json_array_elements('body')}) AS record_count"
)


def _landed_files_sql(pages: str) -> str:
    return f"""(SELECT feed_id, page, run_id, body FROM {pages} QUALIFY
        row_number() OVER (PARTITION BY feed_id, page ORDER BY started_at DESC, run_id DESC) = 1)"""


def raw_files_after_landing_sql(pages: str) -> str:
    return f"""(SELECT * FROM {_landed_files_sql(pages)} UNION ALL
        SELECT * FROM {_EXISTING_FILES} ANTI JOIN {_landed_files_sql(pages)} USING (feed_id, page))"""


def curated_table_sql(files: str, updated_at: str) -> str:
    distinct_records = (
        f"(SELECT DISTINCT {sql.TYPED_FIELDS} FROM {build_json_records_sql(files)})"
    )
    return f"SELECT {sql.cleaned_columns()}, {updated_at} AS updated_at FROM {distinct_records}"


FILES_REPLACED_BY_NAME = f"""
WITH good AS {VALID_PAGES} SELECT {_INVENTORY} FROM {raw_files_after_landing_sql("good")}
"""

FILES_OF_COMPLETE_RUNS = f"""
WITH good AS {VALID_PAGES},
chosen AS (
    SELECT run_id, feed_id FROM {PLANNED_RUNS} r
    WHERE due_pages = (SELECT count(*) FROM good WHERE good.run_id = r.run_id)
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY started_at DESC, run_id DESC) = 1)
SELECT {_INVENTORY} FROM good SEMI JOIN chosen USING (run_id)
UNION ALL SELECT {_INVENTORY} FROM {_EXISTING_FILES} ANTI JOIN chosen USING (feed_id)
"""

_FILES_AS_ARRAYS = f"""(
    SELECT * REPLACE (CASE json_type({sql.parse_json("body")})
        WHEN 'ARRAY' THEN body WHEN 'OBJECT' THEN '[' || body || ']' ELSE '[{{}}]' END AS body)
    FROM raw_files WHERE regexp_matches(body, '\\S'))"""

ARCHIVED_RECORDS = f"""
SELECT feed_id, {sql.utc_date(sql.CURATION_TIME)} AS load_date, page, modified_at AS fetched_at,
       {sql.CURATION_TIME} AS landed_at, {", ".join(sql.FIELDS)}
FROM {build_array_elements_sql(_FILES_AS_ARRAYS)} WHERE is_object
"""

FIRST_CURATED_TABLE = curated_table_sql("raw_files", sql.CURATION_TIME)

MERGED_CURATED_TABLE = f"""
WITH source AS ({FIRST_CURATED_TABLE}) {sql.merge_by_id(sql.STORED, "source")}
"""

VALUES_CHANGED_BY_MERGE = f"""
WITH earlier AS (SELECT {sql.CURATED_COLUMNS} FROM {sql.STORED}),
later AS (SELECT {sql.CURATED_COLUMNS} FROM ({MERGED_CURATED_TABLE}))
SELECT *, count(*) AS row_count FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later))
GROUP BY ALL
"""

SUMMARY_OF_LANDED_PAGES = sql.summary_counts(
    f"({curated_table_sql(_landed_files_sql(VALID_PAGES), sql.REFRESH_TIME)})"
)


def _daily_refresh_ctes(day: int) -> str:
    has_runs = f"EXISTS (SELECT 1 FROM days WHERE day_no = {day})"
    pages = f"(SELECT * FROM good JOIN days USING (run_date) WHERE day_no <= {day})"
    return f"""
    source_{day} AS (SELECT id, brewery_type, country
                     FROM ({curated_table_sql(raw_files_after_landing_sql(pages), "NULL")}) WHERE {has_runs}),
    curated_{day} AS ({sql.merge_by_id(f"curated_{day - 1}", f"source_{day}")}),
    counts_{day} AS (SELECT * FROM ({sql.summary_counts(f"curated_{day}")}) WHERE {has_runs}),
    summary_{day} AS ({sql.merge_by_group(f"summary_{day - 1}", f"counts_{day}")})"""


# The daily CTEs are unrolled, so they support at most four run dates.
_DAYS = (1, 2, 3, 4)

_DAILY_LAYER_CTES = f"""
good AS {VALID_PAGES},
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS day_no
         FROM (SELECT DISTINCT run_date FROM feed_runs)),
curated_0 AS (SELECT id, brewery_type, country FROM {sql.STORED}),
summary_0 AS (SELECT * FROM stored_counts),
{",".join(map(_daily_refresh_ctes, _DAYS))}"""

SUMMARY_AFTER_DAILY_REFRESHES = f"WITH {_DAILY_LAYER_CTES} SELECT * FROM summary_4"


def _daily_checks_sql(day: int) -> str:
    """Build the quality check query for one day, shadowing its input tables with that day's CTEs."""
    return f"""(
        WITH raw_breweries AS (FROM archive WHERE day_no <= {day}),
            stored_breweries AS (FROM curated_{day}), stored_counts AS (FROM summary_{day})
        SELECT run_date, kind, rule_name, checked, failed FROM ({RESULTS_OF_ALL_CHECKS})
        JOIN days ON day_no = {day} AND coalesce(load_date, run_date) = run_date)"""


LOG_AFTER_DAILY_CHECKS = f"""
WITH {_DAILY_LAYER_CTES},
written AS (
    SELECT run_date AS load_date, day_no, feed_id, body FROM good JOIN days USING (run_date)
    QUALIFY row_number() OVER (PARTITION BY run_date, feed_id, page
                               ORDER BY started_at DESC, run_id DESC) = 1),
archive AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, * FROM {build_array_elements_sql("written")} WHERE is_object)
{" UNION ALL ".join(map(_daily_checks_sql, _DAYS))}
"""

# The assignment of groups to files is unspecified, so the two file-related columns are omitted.
GROUP_POSITIONS_AFTER_DAILY_REFRESHES = f"""
WITH {_DAILY_LAYER_CTES},
groups AS (
    SELECT country, brewery_type, count(is_curated) AS row_count,
           count(brewery_count) AS summary_rows, sum(brewery_count)::BIGINT AS summary_total
    FROM (SELECT *, true AS is_curated FROM curated_4 UNION ALL BY NAME FROM summary_4)
    GROUP BY 1, 2),
placed AS (
    SELECT *, CASE WHEN row_count > 0 THEN sum(row_count) OVER (
        PARTITION BY country ORDER BY brewery_type NULLS FIRST)::BIGINT END AS last_row
    FROM groups)
SELECT country, brewery_type, row_count, last_row - row_count + 1 AS first_row, last_row,
       summary_rows, summary_total
FROM placed
"""

VALIDATED_ELEMENTS = f"""
SELECT feed_id, page, element_no,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN {sql.filled("id")} IS NULL THEN 'no_id'
            WHEN ({sql.filled("e.longitude")} IS NOT NULL AND {sql.parse_decimal("e.longitude")} IS NULL)
              OR ({sql.filled("e.latitude")} IS NOT NULL AND {sql.parse_decimal("e.latitude")} IS NULL)
            THEN 'bad_coordinate' END AS reason,
       id, postal_code,
       {sql.parse_decimal("e.longitude")} AS longitude, {sql.parse_decimal("e.latitude")} AS latitude
FROM {build_array_elements_sql("raw_files")} e
UNION ALL
SELECT feed_id, page, 0, 'bad_file', NULL, NULL, NULL, NULL
FROM raw_files WHERE {sql.json_array_elements("body")} IS NULL
"""


def _latest_records_sql(files: str) -> str:
    typed_records = f"""(SELECT modified_at, feed_id, page, element_no, element, {sql.TYPED_FIELDS}
        FROM {build_array_elements_sql(files)} WHERE is_object)"""
    return f"""(
        SELECT * FROM (SELECT modified_at, feed_id, page, element_no, element, {sql.cleaned_columns()}
                       FROM {typed_records})
        WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id
            ORDER BY modified_at DESC, feed_id DESC, page DESC, element_no DESC) = 1)"""


TABLE_WITH_CHANGED_FILES = f"""
WITH changed AS (
    SELECT * FROM raw_files
    WHERE coalesce(modified_at > (SELECT max(updated_at) FROM stored_breweries), true)),
source AS (SELECT {sql.CURATED_COLUMNS}, modified_at AS updated_at FROM {_latest_records_sql("changed")})
{sql.replace_by_id(sql.STORED, "source")}
"""

TABLE_WITH_TAP_COUNTS = f"""
WITH source AS (
    SELECT id, name, country,
           CASE WHEN json_type(element, '$.tap_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(element ->> '$.tap_count' AS BIGINT) END AS tap_count,
           {sql.CURATION_TIME} AS updated_at
    FROM {_latest_records_sql("raw_files")})
SELECT id, name, country, tap_count, updated_at FROM ({sql.replace_by_id(sql.STORED, "source")})
"""

# Whether a load merges depends on earlier loads, so a recursive CTE accumulates the merged ones.
# An id's target row count comes from the stored table or the first merged load that contains it.
CONFLICTS_PER_LOAD = f"""
WITH RECURSIVE loads AS {sql.LOADS},
offered AS (
    SELECT load_no, load_date, {sql.trim("id")} AS id, count(*) AS row_count
    FROM (SELECT DISTINCT load_date, {sql.TYPED_FIELDS} FROM raw_breweries)
    JOIN loads USING (load_date) GROUP BY 1, 2, 3),
origins AS (
    SELECT 0 AS load_no, id, count(*) AS row_count FROM stored_breweries GROUP BY id
    UNION ALL SELECT load_no, id, row_count FROM offered),
clashes AS (
    SELECT s.load_no, s.load_date, s.id, s.row_count AS source_rows,
           t.load_no AS origin, t.row_count AS target_rows
    FROM offered s JOIN origins t ON s.id = t.id AND t.load_no < s.load_no WHERE s.row_count > 1),
blockers AS (
    SELECT load_no, list(DISTINCT origin) AS origins FROM loads LEFT JOIN clashes USING (load_no)
    GROUP BY 1),
progress(load_no, merged) AS (
    SELECT 0::BIGINT, [0::BIGINT]
    UNION ALL
    SELECT b.load_no,
           CASE WHEN list_has_any(merged, b.origins) THEN merged ELSE merged || [b.load_no] END
    FROM progress p JOIN blockers b ON b.load_no = p.load_no + 1)
SELECT load_date, id, source_rows, arg_min(target_rows, origin) AS target_rows
FROM clashes JOIN progress USING (load_no) WHERE list_contains(merged, origin) GROUP BY 1, 2, 3
"""

REPAIRED_TABLE = f"""
WITH source AS (
    SELECT {sql.CURATED_COLUMNS}, {sql.CURATION_TIME} AS updated_at
    FROM (SELECT fetched_at, record_id, {sql.cleaned_columns(sql.filled)} FROM {sql.TYPED_ARCHIVE})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1),
survivors AS (
    SELECT * FROM stored_breweries WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY updated_at DESC, {", ".join(f"{name} NULLS LAST" for name in sql.VALUE_COLUMNS)}) = 1),
target AS (SELECT * REPLACE (coalesce(nullif(country, ''), 'Unknown') AS country) FROM survivors)
{sql.replace_by_id("target", "source")}
"""

TABLE_AFTER_ALL_LOADS = f"""
WITH source AS (
    SELECT {sql.CURATED_COLUMNS}, {sql.at_hour("load_date", 21)} AS updated_at FROM {sql.SNAPSHOTS}
    QUALIFY load_date = max(load_date) OVER (PARTITION BY id))
{sql.replace_by_id(sql.STORED, "source")}
"""

TABLE_OF_PUBLISHED_RECORDS = f"""
WITH published AS (SELECT record_id FROM ({GATE_OUTCOMES}) WHERE outcome = 'published'),
source AS (
    SELECT {sql.CURATED_COLUMNS}, {sql.at_hour("load_date", 21)} AS updated_at
    FROM {sql.CLEAN_ARCHIVE} SEMI JOIN published USING (record_id) WHERE id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY load_date DESC, fetched_at DESC, record_id DESC) = 1)
{sql.replace_by_id(sql.STORED, "source")}
"""

_UNCHANGED = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in sql.VALUE_COLUMNS
)

TABLE_WITH_CHANGED_ROWS = f"""
WITH source AS (SELECT {sql.CURATED_COLUMNS}, {sql.CURATION_TIME} AS updated_at FROM {sql.LATEST})
SELECT t.* FROM {sql.STORED} t LEFT JOIN source s ON s.id = t.id
WHERE s.id IS NULL OR ({_UNCHANGED})
UNION ALL
SELECT s.* FROM source s LEFT JOIN {sql.STORED} t ON s.id = t.id
WHERE t.id IS NULL OR NOT ({_UNCHANGED})
"""

SYNCED_TABLE = f"""
WITH recent AS (
    SELECT *, dense_rank() OVER (ORDER BY load_date DESC) AS age
    FROM {sql.LOADS} LEFT JOIN {sql.SNAPSHOTS} USING (load_date) QUALIFY age <= 3),
source AS (
    SELECT {sql.CURATED_COLUMNS}, {sql.at_hour("load_date", 21)} AS updated_at FROM recent
    WHERE age = 1 AND id IS NOT NULL),
target AS (SELECT * FROM {sql.STORED} SEMI JOIN recent USING (id))
{sql.replace_by_id("target", "source")}
"""

MERGE_EFFECTS_PER_COUNTRY = f"""
WITH pairs AS (
    SELECT t.country AS old, s.country AS new,
           CASE WHEN t.updated_at IS NULL THEN 'inserted' WHEN s.id IS NULL THEN 'kept'
                WHEN s.country IS NOT DISTINCT FROM t.country THEN 'updated'
                ELSE 'moved_in' END AS effect
    FROM {sql.STORED} t FULL JOIN {sql.LATEST} s ON s.id = t.id),
effects AS (
    SELECT CASE WHEN effect = 'kept' THEN old ELSE new END AS country, effect FROM pairs
    UNION ALL SELECT old, 'moved_out' FROM pairs WHERE effect = 'moved_in')
SELECT country, count(*) FILTER (effect = 'kept') AS kept,
       count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'moved_in') AS moved_in,
       count(*) FILTER (effect = 'moved_out') AS moved_out,
       count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect <> 'moved_out') AS rows_after
FROM effects GROUP BY country
"""

ROWS_OF_ONE_AREA = """
SELECT * FROM stored_breweries
WHERE country IN (SELECT country FROM countries WHERE area = 'Midmere')
"""

_OLD_AND_NEW_COUNTS = f"""(
    SELECT brewery_type, country, brewery_count AS old FROM stored_counts UNION ALL BY NAME
    SELECT brewery_type, country, brewery_count AS new FROM ({IDS_PER_GROUP}))"""

NULL_SAFE_SUMMARY = f"""
SELECT brewery_type, country, coalesce(max(new), max(old)) AS brewery_count
FROM {_OLD_AND_NEW_COUNTS} GROUP BY 1, 2
"""

SUMMARY_AUDIT = f"""
SELECT brewery_type, country, count(old) AS stored_rows,
       coalesce(sum(old), 0)::BIGINT AS stored_total, max(new) AS brewery_count,
       CASE WHEN count(old) = 0 THEN 'missing' WHEN count(new) = 0 THEN 'stale'
            WHEN count(old) > 1 THEN 'repeated' WHEN sum(old) <> max(new) THEN 'wrong'
            ELSE 'right' END AS verdict
FROM {_OLD_AND_NEW_COUNTS} GROUP BY 1, 2
"""

TRANSITIONS_PER_LOAD_AND_GROUP = f"""
WITH loads AS {sql.LOADS},
members AS (
    SELECT l.load_no, id, {{'brewery_type': brewery_type, 'country': country}} AS place
    FROM loads l JOIN {sql.SNAPSHOTS} s ON s.load_date <= l.load_date
    QUALIFY s.load_date = max(s.load_date) OVER (PARTITION BY l.load_no, id)),
sides AS (
    SELECT load_no, id, place, bool_or(is_now) AS now, bool_or(NOT is_now) AS was
    FROM (SELECT *, true AS is_now FROM members
          UNION ALL SELECT load_no + 1, id, place, false FROM members)
    GROUP BY 1, 2, 3)
SELECT load_date, place.brewery_type AS brewery_type, place.country AS country,
       count(*) FILTER (NOT was) AS entered_count, count(*) FILTER (NOT now) AS left_count,
       count(*) FILTER (now) AS brewery_count
FROM sides JOIN loads USING (load_no) GROUP BY 1, 2, 3 HAVING entered_count + left_count > 0
"""

COUNTS_PER_LOAD_AND_GROUP = f"""
WITH snapshots AS {sql.SNAPSHOTS},
counts AS (
    SELECT unnest((SELECT list(load_date) FROM {sql.LOADS})) AS load_date, brewery_type, country,
           NULL AS id
    FROM (SELECT DISTINCT brewery_type, country FROM snapshots)
    UNION ALL SELECT load_date, brewery_type, country, id FROM snapshots)
SELECT load_date, brewery_type, country, count(id) AS brewery_count,
       count(id) - lag(count(id)) OVER (PARTITION BY brewery_type, country ORDER BY load_date)
           AS count_change
FROM counts GROUP BY 1, 2, 3
"""
