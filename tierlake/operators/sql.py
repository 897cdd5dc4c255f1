"""DuckDB SQL reference queries for the individual operators."""

from tierlake.functions import sql

TRIMMED_RECORDS = "SELECT record_id, {} FROM raw_breweries".format(
    ", ".join(
        name if name in ("longitude", "latitude") else f"{sql.trim(name)} AS {name}"
        for name in sql.FIELDS
    )
)

FIRST_ADDRESS_LINE = """
SELECT record_id, trim(coalesce(address_1, address_2, address_3), ' ') AS address FROM raw_breweries
"""

COUNTRY_OR_DEFAULT = """
SELECT record_id, coalesce(trim(country, ' '), 'Unknown') AS country FROM raw_breweries
"""

NUMERIC_COORDINATES = f"""
SELECT record_id, {sql.parse_decimal("longitude")} AS longitude, {sql.parse_decimal("latitude")} AS latitude
FROM raw_breweries
"""

IDS_WITH_RUN_TIMESTAMP = (
    f"SELECT record_id, id, {sql.CURATION_TIME} AS updated_at FROM raw_breweries"
)

CONFORMED_RECORDS = f"""
SELECT {sql.cleaned_columns()}, record_id FROM (SELECT record_id, {sql.TYPED_FIELDS} FROM raw_breweries)
"""

DISTINCT_RECORDS = f"SELECT DISTINCT {', '.join(sql.FIELDS)} FROM raw_breweries"

SUMMARY_INPUT = "SELECT brewery_type, country, id FROM stored_breweries"

IDS_PER_GROUP = sql.summary_counts("stored_breweries")

LATEST_RECORDS_MERGED = f"""
WITH news AS (SELECT {sql.CURATED_COLUMNS}, fetched_at AS updated_at FROM {sql.LATEST})
{sql.merge_by_id("stored_breweries", "news")}
"""

RECOUNT_MERGED = f"""
WITH recount AS ({IDS_PER_GROUP}) {sql.merge_by_group("stored_counts", "recount")}
"""
