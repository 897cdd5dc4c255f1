"""DuckDB SQL fragments shared by the reference queries that define expected results.

The reference queries are not written to scale and share no code with the Spark jobs. The tests
run both against the same exports and compare the results.
"""

FIELDS = """id name brewery_type address_1 address_2 address_3 city state_province postal_code
country longitude latitude phone website_url state street""".split()

VALUE_COLUMNS = (
    """name brewery_type address city state postal_code country longitude latitude phone
website_url""".split()
)

CURATED_COLUMNS = ", ".join(["id", *VALUE_COLUMNS])


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def filled(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def parse_decimal(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def utc_date(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_hour(timestamp: str) -> str:
    return f"(date_trunc('hour', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def at_hour(day: str, hour: int) -> str:
    return f"(({day} + INTERVAL {hour} HOUR) AT TIME ZONE 'UTC')"


def parse_json(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def json_array_elements(text: str) -> str:
    """Build SQL that returns a JSON array's elements as a list, or null for any other input."""
    parsed = parse_json(text)
    return f"(CASE WHEN json_type({parsed}) = 'ARRAY' THEN json_extract({parsed}, '$[*]') END)"


def great_circle_km(lon: str, lat: str, other_lon: str, other_lat: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({other_lat} - ({lat})) / 2), 2) + cos(radians({lat}))
        * cos(radians({other_lat})) * pow(sin(radians({other_lon} - ({lon})) / 2), 2))))"""


TYPED_FIELDS = ", ".join(
    f"{parse_decimal(name)} AS {name}" if name in ("longitude", "latitude") else name
    for name in FIELDS
)


def cleaned_columns(text=trim) -> str:
    """Build the select list of curated columns. Coordinates must already be doubles."""
    return f"""{text("id")} AS id, {text("name")} AS name, {text("brewery_type")} AS brewery_type,
        coalesce({text("address_1")}, {text("address_2")}, {text("address_3")}) AS address,
        {text("city")} AS city, {text("state")} AS state, {text("postal_code")} AS postal_code,
        nullif(coalesce({text("country")}, 'Unknown'), '') AS country, longitude, latitude,
        {text("phone")} AS phone, {text("website_url")} AS website_url"""


DEDUPLICATED_ARCHIVE = "(SELECT DISTINCT * FROM raw_breweries)"

TYPED_ARCHIVE = f"(SELECT load_date, fetched_at, record_id, {TYPED_FIELDS} FROM {DEDUPLICATED_ARCHIVE})"

CLEAN_ARCHIVE = f"(SELECT load_date, fetched_at, record_id, {cleaned_columns()} FROM {TYPED_ARCHIVE})"

LATEST = f"""(SELECT * FROM {CLEAN_ARCHIVE} WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

SNAPSHOTS = f"""(SELECT * FROM {CLEAN_ARCHIVE} WHERE id <> '' QUALIFY
    row_number() OVER (PARTITION BY load_date, id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

LOADS = """(SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no
    FROM (SELECT DISTINCT load_date FROM raw_breweries))"""

STORED = "(SELECT * REPLACE (nullif(country, '') AS country) FROM stored_breweries)"

CURATION_TIME = "TIMESTAMPTZ '2024-03-12 21:00:00+00'"
REFRESH_TIME = "TIMESTAMPTZ '2024-03-15 23:00:00+00'"


def summary_counts(curated: str) -> str:
    return f"SELECT brewery_type, country, count(id) AS brewery_count FROM {curated} GROUP BY 1, 2"


def merge_by_id(target: str, source: str) -> str:
    """Build SQL for an upsert on id. Target rows matched by multiple source rows are unchanged."""
    unique_source = (
        f"(SELECT * FROM {source} QUALIFY count(*) OVER (PARTITION BY id) = 1)"
    )
    return f"""
        SELECT s.* FROM {target} t JOIN {unique_source} s ON s.id = t.id
        UNION ALL SELECT t.* FROM {target} t ANTI JOIN {unique_source} s ON s.id = t.id
        UNION ALL SELECT s.* FROM {source} s ANTI JOIN {target} t ON s.id = t.id"""


def merge_by_group(target: str, source: str) -> str:
    join_condition = "s.brewery_type = t.brewery_type AND s.country = t.country"
    return f"""
        SELECT s.* FROM {source} s LEFT JOIN {target} t ON {join_condition}
        UNION ALL SELECT t.* FROM {target} t ANTI JOIN {source} s ON {join_condition}"""


def replace_by_id(target: str, source: str) -> str:
    return f"""
        SELECT * FROM {source}
        UNION ALL BY NAME SELECT t.* FROM {target} t ANTI JOIN {source} s ON s.id = t.id"""
