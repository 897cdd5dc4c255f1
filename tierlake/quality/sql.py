"""DuckDB SQL equivalents of the data quality checks and monitors."""

from tierlake.breweries import REQUIRED_FIELDS, COMMON_TYPES
from tierlake.functions import sql
from tierlake.sources.sql import (
    VALID_PAGES,
    PAGE_STATUSES,
    PLANNED_RUNS,
    RESPONSES,
    build_array_elements_sql,
)

_TRIMMED = "(SELECT load_date, {} FROM {})".format(
    ", ".join(f"{sql.trim(name)} AS {name}" for name in sql.FIELDS),
    sql.DEDUPLICATED_ARCHIVE,
)

_FIELD_VALUES = f"""(
    SELECT record_id, feed_id, load_date, {sql.filled("id")} AS id,
           unnest({sql.FIELDS}) AS field_name, unnest([{", ".join(sql.FIELDS)}]) AS value
    FROM {sql.DEDUPLICATED_ARCHIVE})"""


def _rule_counts_per_load_sql(
    source_sql: str, rules: dict[str, tuple[str, str]]
) -> str:
    """Build SQL counting checked and failed rows per load for each (row filter, assertion) rule."""
    rule_queries = [
        f"""SELECT load_date, '{name}' AS rule_name, count(*) FILTER ({row_filter}) AS checked,
                   count(*) FILTER (({row_filter}) AND ({assertion}) IS NOT TRUE) AS failed
            FROM checked_rows GROUP BY 1"""
        for name, (row_filter, assertion) in rules.items()
    ]
    return f"WITH checked_rows AS {source_sql} " + " UNION ALL ".join(rule_queries)


MISSING_REQUIRED_FIELDS = f"""
SELECT load_date, field_name, count(*) AS checked, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       null_count + blank_count AS failed
FROM {_FIELD_VALUES} WHERE field_name IN {REQUIRED_FIELDS} GROUP BY 1, 2
"""

INCONSISTENT_FIELDS = _rule_counts_per_load_sql(
    f"""(SELECT *, coalesce(address_1, address_2, address_3) AS address,
                len(list_filter([address_1, address_2, address_3], lambda a: a <> '')) AS lines
         FROM {_TRIMMED})""",
    {
        "state_agrees": ("true", "state IS NOT DISTINCT FROM state_province"),
        "street_agrees": ("true", "street IS NOT DISTINCT FROM address"),
        "one_address_line": ("true", "lines <= 1"),
        "address_not_hidden": ("true", "lines = 0 OR address <> ''"),
        "coordinates_paired": (
            "true",
            f"({sql.parse_decimal('longitude')} IS NULL) = ({sql.parse_decimal('latitude')} IS NULL)",
        ),
    },
)

IMPLAUSIBLE_VALUES = _rule_counts_per_load_sql(
    f"""(SELECT *, {sql.parse_decimal("longitude")} AS x, {sql.parse_decimal("latitude")} AS y
         FROM {_TRIMMED} LEFT JOIN countries USING (country))""",
    {
        "longitude_range": ("longitude <> ''", "abs(x) <= 180"),
        "latitude_range": ("latitude <> ''", "abs(y) <= 90"),
        "phone_digits": (
            "phone <> ''",
            "len(regexp_extract_all(phone, '[0-9]')) BETWEEN 7 AND 15",
        ),
        "type_known": ("brewery_type <> ''", f"brewery_type IN {COMMON_TYPES}"),
        "inside_country": (
            "area IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL",
            "x BETWEEN min_longitude AND max_longitude AND y BETWEEN min_latitude AND max_latitude",
        ),
        "postal_shape": (
            "area IS NOT NULL AND postal_code <> ''",
            """length(postal_code) = length(postal_shape) AND list_bool_and(list_transform(
                   range(1, length(postal_shape) + 1), lambda i: CASE postal_shape[i]
                       WHEN '9' THEN postal_code[i] BETWEEN '0' AND '9'
                       WHEN 'A' THEN postal_code[i] BETWEEN 'A' AND 'Z'
                       ELSE postal_code[i] = postal_shape[i] END))""",
        ),
    },
)

_SAME_GROUP = """o.brewery_type IS NOT DISTINCT FROM s.brewery_type
    AND o.country IS NOT DISTINCT FROM s.country"""

DUPLICATE_AND_ORPHAN_KEYS = f"""
WITH curated AS (SELECT id FROM stored_breweries WHERE id IS NOT NULL),
raw AS (SELECT DISTINCT {sql.trim("id")} AS id FROM raw_breweries WHERE id IS NOT NULL)
SELECT 'curated_id_unique' AS rule_name, count(*) AS checked, count(*) FILTER (n > 1) AS failed
FROM (SELECT count(*) OVER (PARTITION BY id) AS n FROM curated)
UNION ALL
SELECT 'curated_id_in_raw', count(*), count(*) FILTER (id NOT IN (FROM raw)) FROM curated
UNION ALL
SELECT 'raw_id_in_curated', count(*), count(*) FILTER (id NOT IN (FROM curated)) FROM raw
UNION ALL
SELECT 'curated_country_known', count(*), count(*) FILTER (area IS NULL)
FROM stored_breweries LEFT JOIN countries USING (country)
UNION ALL
SELECT 'summary_key_unique', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) OVER (PARTITION BY brewery_type, country) AS n FROM stored_counts)
UNION ALL
SELECT 'summary_group_in_curated', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM stored_breweries o WHERE {_SAME_GROUP}))
FROM stored_counts s
"""

RESULTS_OF_ALL_CHECKS = f"""
SELECT load_date, 'completeness' AS kind, field_name AS rule_name, checked, failed
FROM ({MISSING_REQUIRED_FIELDS})
UNION ALL BY NAME SELECT 'consistency' AS kind, * FROM ({INCONSISTENT_FIELDS})
UNION ALL BY NAME SELECT 'accuracy' AS kind, * FROM ({IMPLAUSIBLE_VALUES})
UNION ALL BY NAME SELECT 'integrity' AS kind, * FROM ({DUPLICATE_AND_ORPHAN_KEYS})
"""

LOG_OF_ALL_CHECKS = f"""
SELECT NULL::BIGINT AS feed_id,
       coalesce({sql.at_hour("load_date", 22)}, {sql.CURATION_TIME}) AS run_at,
       kind, rule_name, checked, failed
FROM ({RESULTS_OF_ALL_CHECKS})
"""

_RULE_EVALUATION_CTES = f"""
field_values AS (
    SELECT * REPLACE (coalesce({sql.trim("value")}, '') AS value) FROM {_FIELD_VALUES}),
verdicts AS (
    SELECT v.record_id, v.feed_id, v.load_date, r.*, CASE
        WHEN test_name = 'present' THEN v.value = ''
        WHEN test_name = 'same_as' THEN v.value <> o.value
        WHEN v.value = '' THEN false
        WHEN test_name = 'in_range' THEN ({sql.parse_decimal("v.value")}
            BETWEEN try_cast(args[1] AS DOUBLE) AND try_cast(args[2] AS DOUBLE)) IS NOT TRUE
        WHEN test_name = 'matches' THEN NOT regexp_full_match(v.value, args[1])
        WHEN test_name = 'one_of' THEN NOT list_contains(args, v.value) END AS fails
    FROM field_values v JOIN quality_rules r ON r.field_name = v.field_name
    LEFT JOIN field_values o ON o.record_id = v.record_id AND o.field_name = args[1]),
results AS (
    SELECT feed_id, load_date, rule_name, kind, blocking, count(*) AS checked,
           count(*) FILTER (fails) AS failed, failed / checked > min(max_failed_share) AS breached
    FROM verdicts GROUP BY 1, 2, 3, 4, 5)"""

RULE_RESULTS = f"""
WITH {_RULE_EVALUATION_CTES}
SELECT feed_id, {sql.at_hour("load_date", 22)} AS run_at, rule_name, kind, checked, failed, breached
FROM results
"""

GATE_OUTCOMES = f"""
WITH {_RULE_EVALUATION_CTES},
failures AS (
    SELECT record_id, string_agg(rule_name, ',' ORDER BY rule_name) AS failed_rules
    FROM verdicts WHERE blocking AND fails GROUP BY 1),
held AS (SELECT DISTINCT feed_id, load_date, true AS is_held
         FROM results WHERE blocking AND breached)
SELECT record_id, feed_id, CASE WHEN failed_rules IS NOT NULL THEN 'quarantined'
                                WHEN is_held THEN 'held' ELSE 'published' END AS outcome,
       failed_rules
FROM {sql.DEDUPLICATED_ARCHIVE} LEFT JOIN failures USING (record_id) LEFT JOIN held USING (feed_id, load_date)
"""

FIELD_PROFILES = f"""
WITH field_values AS {_FIELD_VALUES},
commonest AS (
    SELECT load_date, field_name, value AS top_value, count(*) AS n FROM field_values
    WHERE value IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY load_date, field_name ORDER BY n DESC, value) = 1)
SELECT load_date, field_name, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       avg(length(value)) AS mean_length, min(top_value) AS top_value,
       coalesce(min(n), 0) AS top_count
FROM field_values LEFT JOIN commonest USING (load_date, field_name) GROUP BY 1, 2
"""

OBSERVED_FIELDS_AND_TYPES = f"""
WITH records AS (
    SELECT {sql.utc_date("fetched_at")} AS fetch_date, [run_id, page, element_no] AS record, element
    FROM {build_array_elements_sql(f"(SELECT * FROM {RESPONSES} WHERE http_status = 200)")} WHERE is_object),
mentions AS (
    SELECT fetch_date, record, member.key AS field_name, member.id::BIGINT AS place,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM records, json_each(element) member
    UNION ALL SELECT fetch_date, record, unnest({sql.FIELDS}), -1, 'absent' FROM records)
SELECT fetch_date, field_name, json_type, count(*) AS record_count,
       CASE WHEN NOT list_contains({sql.FIELDS}, field_name) THEN 'new_field'
            WHEN json_type IN ('null', 'absent') THEN 'no_value'
            WHEN json_type = if(field_name IN ('longitude', 'latitude'), 'number', 'string')
            THEN 'as_declared' ELSE 'other_type' END AS verdict
FROM (SELECT fetch_date, record, field_name, arg_max(json_type, place) AS json_type
      FROM mentions GROUP BY 1, 2, 3)
GROUP BY 1, 2, 3
"""

DUPLICATE_IDS = f"""
SELECT load_date, id, min(records) AS record_count, min(feeds) AS feed_count,
       CASE WHEN max(forms) = 1 THEN 'exact' WHEN max(trimmed_forms) = 1 THEN 'padding'
            ELSE 'conflict' END AS kind,
       string_agg(field_name, ',' ORDER BY field_name) FILTER (trimmed_forms > 1)
           AS differing_fields
FROM (SELECT load_date, id, field_name, count(*) AS records, count(DISTINCT feed_id) AS feeds,
             count(DISTINCT [value]) AS forms,
             count(DISTINCT [{sql.trim("value")}]) AS trimmed_forms
      FROM {_FIELD_VALUES} WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING records > 1)
GROUP BY 1, 2
"""

_KM_FROM_CENTRE = {
    cause: sql.great_circle_km(lon, lat, "east", "north")
    for cause, lon, lat in (
        ("as_given", "longitude", "latitude"),
        ("swapped", "latitude", "longitude"),
        ("sign", "-longitude", "latitude"),
    )
}

LISTINGS_FAR_FROM_THEIR_CITY = f"""
WITH points AS (
    SELECT DISTINCT id, country, city, longitude, latitude FROM stored_breweries
    WHERE id <> '' AND country <> '' AND city <> ''
      AND abs(longitude) <= 180 AND abs(latitude) <= 90),
centres AS (
    SELECT country, city, list_sort(list(longitude))[(count(*) + 1) // 2] AS east,
           list_sort(list(latitude))[(count(*) + 1) // 2] AS north
    FROM points GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT id, country, city, longitude, latitude, {_KM_FROM_CENTRE["as_given"]} AS distance_km,
       CASE WHEN longitude = 0 AND latitude = 0 THEN 'zero'
            WHEN abs(longitude) <= 90 AND {_KM_FROM_CENTRE["swapped"]} <= 50 THEN 'swapped'
            WHEN {_KM_FROM_CENTRE["sign"]} <= 50 THEN 'sign' ELSE 'other' END AS cause
FROM points JOIN centres USING (country, city) WHERE distance_km > 50
"""

RUN_RECONCILIATION = f"""
SELECT r.run_id, r.feed_id, r.announced, count(DISTINCT page) AS good_pages,
       count(page) AS record_count, count(DISTINCT {sql.filled("id")}) AS distinct_ids,
       CASE WHEN r.announced IS NULL THEN 'no_total' WHEN count(page) < r.announced THEN 'short'
            WHEN count(page) > r.announced THEN 'over'
            WHEN distinct_ids < count(page) THEN 'id_gaps'
            ELSE 'complete' END AS verdict
FROM {PLANNED_RUNS} r LEFT JOIN {build_array_elements_sql(VALID_PAGES)} e ON e.run_id = r.run_id GROUP BY 1, 2, 3
"""

STALE_FILES = f"""
WITH files AS (
    SELECT *, (max({sql.utc_date("modified_at")}) OVER () - {sql.utc_date("modified_at")})::INT
        AS age_days FROM raw_files),
ids AS (
    SELECT DISTINCT feed_id, page, age_days, {sql.trim("id")} AS id FROM {build_array_elements_sql("files")}
    WHERE {sql.trim("id")} <> '')
SELECT feed_id, page, age_days, count(id) AS id_count, count(fresh) AS superseded_ids,
       count(id) - count(fresh) AS lingering_ids
FROM files LEFT JOIN ids USING (feed_id, page, age_days)
LEFT JOIN (SELECT DISTINCT id AS fresh FROM ids WHERE age_days = 0) ON fresh = id
WHERE age_days > 0 GROUP BY 1, 2, 3
"""

_SORTED_TIMES = "list_sort(list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL))"

REQUESTS_PER_HOUR = f"""
SELECT {sql.utc_hour("fetched_at")} AS hour_start, count(*) AS request_count,
       count(*) FILTER (p.http_status IS DISTINCT FROM 200) AS failed_count,
       count(*) FILTER (p.http_status = 429) AS throttled_count,
       count(*) FILTER (attempt > 1) AS retry_count,
       count(DISTINCT feed_id) FILTER (p.http_status IS DISTINCT FROM 200) AS failing_feeds,
       {_SORTED_TIMES}[(count(elapsed_ms) * 50 + 99) // 100] AS median_ms,
       {_SORTED_TIMES}[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM feed_pages) p LEFT JOIN feed_runs USING (run_id) GROUP BY 1
"""

AVAILABILITY_PER_FEED_AND_DAY = f"""
WITH tries AS (
    SELECT p.*, CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status <> 200 THEN 'http'
                     WHEN announced IS NULL THEN 'bad_body' END AS fault
    FROM {PLANNED_RUNS} p JOIN feed_runs USING (run_id)),
days AS (
    SELECT feed_id, run_date, count(*) AS try_count, count(fault) AS failed_count,
           last(fault ORDER BY started_at, run_id) FILTER (fault IS NOT NULL) AS last_fault,
           bool_or(fault IS NULL) AS available,
           epoch(min(started_at) FILTER (fault IS NULL) - min(started_at)) AS wait_seconds
    FROM tries GROUP BY 1, 2)
SELECT *, (SELECT count(*) FROM days e
           WHERE e.feed_id = d.feed_id AND e.run_date <= d.run_date AND NOT EXISTS (
               SELECT 1 FROM days up WHERE up.feed_id = d.feed_id AND up.available
                   AND up.run_date BETWEEN e.run_date AND d.run_date))::INT AS days_down
FROM days d
"""

PAGES_FAILED_IN_LATEST_RUNS = f"""
WITH tries AS (
    SELECT s.*, started_at FROM ({PAGE_STATUSES}) s JOIN feed_runs USING (run_id)),
latest AS (
    SELECT run_id FROM {PLANNED_RUNS} WHERE announced IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY started_at DESC, run_id DESC) = 1)
SELECT feed_id, page, t.run_id, t.reason, count(*) FILTER (e.status = 'failed') AS failed_tries,
       max(e.started_at) FILTER (e.status = 'ok') AS last_good_at
FROM tries t JOIN tries e USING (feed_id, page)
WHERE t.status = 'failed' AND t.run_id IN (FROM latest) GROUP BY 1, 2, 3, 4
"""

VOLUME_PER_FEED_AND_DAY = f"""
WITH counts AS (
    SELECT feed_id, load_date, count(*) AS n,
           count(*) FILTER ({sql.utc_date("landed_at")} > load_date) AS late
    FROM {sql.DEDUPLICATED_ARCHIVE} GROUP BY 1, 2),
days AS (
    SELECT feed_id, unnest((SELECT generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)
                            FROM counts))::DATE AS load_date
    FROM (SELECT DISTINCT feed_id FROM counts))
SELECT d.feed_id, d.load_date, coalesce(c.n, 0) AS record_count, coalesce(c.late, 0) AS late_count,
       p.n AS previous_count,
       CASE WHEN c.n IS NULL THEN 'missing' WHEN p.n IS NULL THEN 'first'
            WHEN 4 * c.n < 3 * p.n THEN 'drop' WHEN 4 * c.n > 5 * p.n THEN 'surge'
            ELSE 'ok' END AS status
FROM days d LEFT JOIN counts c ON c.feed_id = d.feed_id AND c.load_date = d.load_date
ASOF LEFT JOIN counts p ON p.feed_id = d.feed_id AND p.load_date < d.load_date
"""

TYPE_DISTRIBUTION_DRIFT = f"""
WITH shares AS (
    SELECT feed_id, load_date, coalesce({sql.trim("brewery_type")}, '') AS category,
           count(*) / sum(count(*)) OVER (PARTITION BY feed_id, load_date) AS share
    FROM {sql.DEDUPLICATED_ARCHIVE} GROUP BY 1, 2, 3),
steps AS (
    SELECT *, lag(load_date) OVER (PARTITION BY feed_id ORDER BY load_date) AS previous_date
    FROM (SELECT DISTINCT feed_id, load_date FROM shares) QUALIFY previous_date IS NOT NULL),
pairs AS (
    SELECT t.feed_id, t.load_date, previous_date, category,
           max(if(s.load_date = t.load_date, share, 0)) AS now,
           max(if(s.load_date = previous_date, share, 0)) AS was
    FROM steps t JOIN shares s
      ON s.feed_id = t.feed_id AND s.load_date BETWEEN previous_date AND t.load_date
    GROUP BY 1, 2, 3, 4)
SELECT feed_id, load_date, previous_date, sum(abs(now - was)) / 2 AS drift,
       count(*) FILTER (was = 0) AS new_types
FROM pairs GROUP BY 1, 2, 3
"""

RESULTS_VS_WEEKLY_BASELINE = f"""
WITH kept AS (
    SELECT *, {sql.utc_date("run_at")} AS run_date FROM quality_log
    WHERE checked > 0 AND failed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, rule_name, run_date ORDER BY run_at DESC) = 1)
SELECT k.feed_id, k.rule_name, k.run_date, k.failed / k.checked AS failed_share,
       count(b.run_date)::INT AS baseline_days, sum(b.failed) / sum(b.checked) AS baseline_share,
       baseline_days >= 3 AND k.failed >= 5
           AND k.failed * sum(b.checked) > 2 * sum(b.failed) * k.checked AS alert
FROM kept k LEFT JOIN kept b ON b.feed_id = k.feed_id AND b.rule_name = k.rule_name
    AND k.run_date - b.run_date BETWEEN 1 AND 7
GROUP BY k.feed_id, k.rule_name, k.run_date, k.failed, k.checked
"""

INCIDENTS = """
WITH results AS (
    SELECT DISTINCT feed_id, rule_name, run_at, failed / checked AS share,
           failed / checked > max_failed_share AS breach
    FROM quality_log JOIN quality_rules USING (rule_name) WHERE checked > 0 AND failed IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (NOT breach) OVER history AS passes,
           lead(run_at) OVER history AS next_at
    FROM results WINDOW history AS (PARTITION BY feed_id, rule_name ORDER BY run_at))
SELECT feed_id, rule_name, min(run_at) AS started_at, max(run_at) AS last_breach_at,
       count(*) AS result_count, max(share) AS worst_share,
       last(next_at ORDER BY run_at) AS resolved_at
FROM numbered WHERE breach GROUP BY feed_id, rule_name, passes
"""

BREACH_CHANGES_PER_FEED_AND_DAY = f"""
WITH daily AS (
    SELECT feed_id, rule_name, blocking, {sql.utc_date("run_at")} AS run_date,
           failed / checked > max_failed_share AS now
    FROM quality_log JOIN quality_rules USING (rule_name) WHERE checked > 0 AND failed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, rule_name, run_date ORDER BY run_at DESC) = 1),
steps AS (
    SELECT *, lag(now, 1, false) OVER (PARTITION BY feed_id, rule_name ORDER BY run_date) AS was
    FROM daily)
SELECT feed_id, run_date,
       CASE WHEN bool_or(now AND NOT was AND blocking) THEN 'critical'
            WHEN bool_or(now AND NOT was) THEN 'warning' ELSE 'recovered' END AS severity,
       string_agg(rule_name, ',' ORDER BY rule_name) FILTER (now AND NOT was) AS broken_rules,
       string_agg(rule_name, ',' ORDER BY rule_name) FILTER (now AND was) AS lasting_rules,
       string_agg(rule_name, ',' ORDER BY rule_name) FILTER (was AND NOT now) AS recovered_rules
FROM steps GROUP BY 1, 2 HAVING bool_or(now <> was)
"""
