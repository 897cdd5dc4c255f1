"""DuckDB reference SQL for the exact (non-approximate) analytics queries."""

from tierlake.functions import sql

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in sorted(sql.VALUE_COLUMNS)
)

CHANGES_BETWEEN_LOADS = f"""
WITH loads AS {sql.LOADS}, snapshots AS (FROM {sql.SNAPSHOTS} JOIN loads USING (load_date)),
compared AS (
    SELECT coalesce(b.load_no, a.load_no + 1) AS load_no, coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           CASE WHEN a.id = b.id THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_fields
    FROM snapshots a FULL JOIN snapshots b ON a.id = b.id AND b.load_no = a.load_no + 1)
SELECT load_date, id, change_kind, changed_fields FROM compared JOIN loads USING (load_no)
WHERE load_no > 1 AND changed_fields IS DISTINCT FROM ''
"""

_DIFFERS_FROM_PREVIOUS = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER life"
    for name in ["id", *sql.VALUE_COLUMNS]
)

LISTING_VERSIONS = f"""
SELECT id, (row_number() OVER life)::INT AS version_no, load_date AS valid_from,
       lead(load_date) OVER life AS valid_to, {", ".join(sql.VALUE_COLUMNS)}
FROM (SELECT * FROM {sql.SNAPSHOTS} WINDOW life AS (PARTITION BY id ORDER BY load_date)
      QUALIFY {_DIFFERS_FROM_PREVIOUS})
WINDOW life AS (PARTITION BY id ORDER BY load_date)
"""

_RECOVERED_FIELDS = [
    "name",
    "brewery_type",
    "postal_code",
    "country",
    "phone",
    "website_url",
]
_RECOVERED_COUNT = " + ".join(
    f"coalesce(min(age) FILTER (r.{name} IS NOT NULL) > 1, false)::INT"
    for name in [*_RECOVERED_FIELDS, "spot"]
)

LAST_KNOWN_VALUES = f"""
WITH records AS (
    SELECT {", ".join(f"{sql.filled(name)} AS {name}" for name in ["id", *_RECOVERED_FIELDS])},
           CASE WHEN abs(longitude) <= 180 AND abs(latitude) <= 90
                THEN [longitude, latitude] END AS spot,
           row_number() OVER (PARTITION BY {sql.filled("a.id")}
                              ORDER BY fetched_at DESC, record_id DESC) AS age
    FROM {sql.TYPED_ARCHIVE} a)
SELECT id, {", ".join(f"arg_min(r.{name}, age) AS {name}" for name in _RECOVERED_FIELDS)},
       arg_min(spot, age)[1] AS longitude, arg_min(spot, age)[2] AS latitude,
       {_RECOVERED_COUNT} AS recovered_count
FROM records r WHERE id IS NOT NULL GROUP BY id
"""

PRESENCE_IN_LOADS = f"""
WITH loads AS {sql.LOADS},
seen AS (
    SELECT *, load_no - lag(load_no) OVER (PARTITION BY id ORDER BY load_no) - 1 AS gap
    FROM (SELECT DISTINCT {sql.trim("id")} AS id, load_date FROM raw_breweries)
    JOIN loads USING (load_date) WHERE id <> '')
SELECT id, min(load_date) AS first_seen, max(load_date) AS last_seen, count(*)::INT AS loads_seen,
       coalesce(max(gap), 0)::INT AS longest_gap, min(later)::INT AS loads_since,
       CASE WHEN min(later) = 0 THEN 'listed' WHEN min(later) <= 2 THEN 'missing'
            ELSE 'gone' END AS status
FROM (SELECT *, (SELECT count(*) FROM loads) - load_no AS later FROM seen) GROUP BY id
"""

TYPE_CHANGES = f"""
SELECT from_type, to_type, count(*) AS transition_count, count(DISTINCT id) AS listing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS from_share
FROM (SELECT id, lag(brewery_type) OVER (PARTITION BY id ORDER BY load_date) AS from_type,
             brewery_type AS to_type
      FROM {sql.SNAPSHOTS} WHERE brewery_type <> '')
WHERE from_type <> to_type GROUP BY 1, 2
"""

COUNTS_PER_PLACE_AND_TYPE = " UNION ALL ".join(
    f"""SELECT '{level}' AS place_level, {country} AS country, {state} AS state, {city} AS city,
               {brewery_type == "NULL"} AS all_types, {brewery_type} AS brewery_type,
               count(id) AS brewery_count, count(DISTINCT id) AS distinct_ids
        FROM stored_breweries GROUP BY ALL HAVING count(*) > 0"""
    for level, country, state, city in (
        ("city", "country", "state", "city"),
        ("state", "country", "state", "NULL"),
        ("country", "country", "NULL", "NULL"),
        ("world", "NULL", "NULL", "NULL"),
    )
    for brewery_type in ("brewery_type", "NULL")
)

TYPES_PER_COUNTRY = """
SELECT country, count(*) AS brewery_count,
       count(*) FILTER (brewery_type = 'micro') AS micro_count,
       count(*) FILTER (brewery_type = 'brewpub') AS brewpub_count,
       count(*) FILTER (brewery_type = 'planning') AS planning_count,
       count(*) FILTER (brewery_type = 'closed') AS closed_count,
       count(*) FILTER (coalesce(brewery_type, '') = '') AS untyped_count,
       count(*) FILTER (brewery_type NOT IN ('', 'micro', 'brewpub', 'planning', 'closed'))
           AS other_count,
       first(brewery_type ORDER BY peers DESC, brewery_type) FILTER (brewery_type <> '')
           AS leading_type,
       count(*) / sum(count(*)) OVER () AS world_share
FROM (SELECT *, count(*) OVER (PARTITION BY country, brewery_type) AS peers
      FROM stored_breweries WHERE id IS NOT NULL)
GROUP BY country
"""

LARGEST_CITIES = """
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY n DESC, city, state NULLS LAST))::INT
           AS city_rank,
       state, city, n AS brewery_count, n / sum(n) OVER (PARTITION BY country) AS country_share
FROM (SELECT country, state, city, count(DISTINCT id) AS n FROM stored_breweries
      WHERE id <> '' AND country <> '' AND city <> '' GROUP BY 1, 2, 3)
QUALIFY city_rank <= 5
"""
