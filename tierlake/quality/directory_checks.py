"""Record-level and cross-layer data quality checks for the brewery directory."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, length

from tierlake.breweries import (
    ADDRESS_LINES,
    BREWERIES,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    COMMON_TYPES,
)
from tierlake.functions.text import (
    decimal_number,
    extract_digits,
    first_non_null,
    matches_format_mask,
    has_text,
)
from tierlake.operators.cleaning import trim_strings
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.quality.checks import (
    check_accuracy,
    check_completeness,
    check_consistency,
    check_integrity,
)
from tierlake.quality.jobs import to_log_entries

_PER_LOAD_OPTIONS = {"by": ["load_date"], "once_per": "record_id"}


def check_required_fields(records: DataFrame) -> DataFrame:
    """Count null and blank values in the required fields."""
    return check_completeness(records, REQUIRED_FIELDS, **_PER_LOAD_OPTIONS)


def check_related_fields(records: DataFrame) -> DataFrame:
    """Count records with inconsistent fields, which lose data when curation drops or coalesces them."""
    address = first_non_null(*ADDRESS_LINES)
    address_line_count = sum(has_text(line).cast("int") for line in ADDRESS_LINES)
    rules = {
        "state_agrees": ("state", "state_province"),
        "street_agrees": ("street", address),
        "one_address_line": (address_line_count > 0, address_line_count == 1),
        "address_not_hidden": (address_line_count > 0, has_text(address)),
        "coordinates_paired": (
            decimal_number("longitude").isNull(),
            decimal_number("latitude").isNull(),
        ),
    }
    return check_consistency(
        trim_strings(records, RECORD_FIELDS), rules, **_PER_LOAD_OPTIONS
    )


def check_plausible_values(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Validate values against ranges, allowed values, formats and the record's country."""
    trimmed = trim_strings(records, RECORD_FIELDS)
    enriched = lookup_join(
        trimmed, broadcast_if_small(countries), ["country"]
    ).withColumns(
        {"east": decimal_number("longitude"), "north": decimal_number("latitude")}
    )
    lon = col("east")
    lat = col("north")
    is_known_country = isnotnull("area")
    in_bounding_box = lon.between(
        col("min_longitude"), col("max_longitude")
    ) & lat.between(col("min_latitude"), col("max_latitude"))
    rules = {
        "longitude_range": (has_text("longitude"), lon.between(-180, 180)),
        "latitude_range": (has_text("latitude"), lat.between(-90, 90)),
        "phone_digits": (
            has_text("phone"),
            length(extract_digits("phone")).between(7, 15),
        ),
        "type_known": (
            has_text("brewery_type"),
            col("brewery_type").isin(*COMMON_TYPES),
        ),
        "inside_country": (
            is_known_country & lon.isNotNull() & lat.isNotNull(),
            in_bounding_box,
        ),
        "postal_shape": (
            is_known_country & has_text("postal_code"),
            matches_format_mask("postal_code", "postal_shape"),
        ),
    }
    return check_accuracy(enriched, rules, **_PER_LOAD_OPTIONS)


def check_cross_layer_keys(
    records: DataFrame, curated: DataFrame, summary: DataFrame, countries: DataFrame
) -> DataFrame:
    """Check key uniqueness in the curated and summary tables, and cross-layer referential integrity."""
    id_results = check_integrity(
        curated.filter(isnotnull("id")),
        ["id"],
        trim_strings(records, ["id"]).filter(isnotnull("id")),
        unique="curated_id_unique",
        in_parent="curated_id_in_raw",
        parent_covered="raw_id_in_curated",
    )
    country_results = check_integrity(
        curated, ["country"], countries, unique=None, in_parent="curated_country_known"
    )
    group_results = check_integrity(
        summary,
        BREWERIES.group_by,
        curated,
        unique="summary_key_unique",
        in_parent="summary_group_in_curated",
    )
    return id_results.union(country_results).union(group_results)


def run_all_checks(
    loads: DataFrame,
    archive: DataFrame,
    curated: DataFrame,
    summary: DataFrame,
    countries: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Run all four kinds of check and return the results as quality log entries.

    Completeness, consistency and accuracy are reported for each load in `loads`. Cross-layer
    integrity results are timestamped with `run_time`.
    """
    reports = {
        "completeness": check_required_fields(loads),
        "consistency": check_related_fields(loads),
        "accuracy": check_plausible_values(loads, countries),
        "integrity": check_cross_layer_keys(archive, curated, summary, countries),
    }
    return reduce(
        DataFrame.union,
        (to_log_entries(report, kind, run_time) for kind, report in reports.items()),
    )
