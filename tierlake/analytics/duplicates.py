"""Detect duplicate listings: different ids that refer to the same place or the same owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierlake.functions.text import ascii_lower, has_text, phone_key, site_key
from tierlake.operators.components import connected_components
from tierlake.operators.joins import lookup_join, semi_join, anti_join
from tierlake.operators.ranking import latest_by_key, get_shuffle_partitions
from tierlake.operators.similarity import find_similar_texts
from tierlake.scratch import materialize

# Target number of ids per salt bucket (tile) when joining ids that share a name to their matches.
_IDS_PER_TILE = 128

MAX_EDITS = 2
MIN_NAME_LENGTH = 8

_CITY_KEYS = ["country", "city"]
_NAME_KEYS = [*_CITY_KEYS, "text"]
_PAIR_KEYS = ["left_id", "right_id"]


def _prepare_listing_names(curated: DataFrame, min_length: int) -> DataFrame:
    return materialize(
        curated.filter(has_text("id") & has_text("country") & has_text("city"))
        .filter(length("name") >= min_length)
        .withColumns({"city": ascii_lower("city"), "text": ascii_lower("name")})
        .select("id", *_NAME_KEYS)
        .distinct()
    )


def find_similar_name_pairs(
    curated: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return id pairs in the same city whose names are within `max_edits` edits, ignoring ASCII case.

    Distinct names are matched first and then joined back to their ids. The join is salted so that
    the pairs for a name shared by many ids are spread across tasks.
    """
    return _build_id_pairs(_prepare_listing_names(curated, min_length), max_edits)


def _build_id_pairs(listing_names: DataFrame, max_edits: int) -> DataFrame:
    name_counts = materialize(listing_names.groupBy(*_NAME_KEYS).count())
    exact_matches = name_counts.filter(col("count") > 1).withColumns(
        {"other_text": col("text"), "edit_distance": lit(0)}
    )
    matches = materialize(
        lookup_join(
            find_similar_texts(name_counts, None, max_edits, within=_CITY_KEYS),
            name_counts,
            _NAME_KEYS,
        )
        .unionByName(exact_matches)
        .withColumn("tiles", ceil(col("count") / _IDS_PER_TILE))
    )
    salted = listing_names.join(matches, _NAME_KEYS).withColumn(
        "tile", pmod(xxhash64("id"), "tiles")
    )
    replicated = (
        listing_names.withColumnsRenamed({"id": "other_id", "text": "other_text"})
        .join(matches, [*_CITY_KEYS, "other_text"])
        .repartition(get_shuffle_partitions(listing_names), "other_id")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .select(*_NAME_KEYS, "other_text", "tile", "other_id")
    )
    id_columns = ["id", "other_id"]
    return (
        salted.join(replicated, [*_NAME_KEYS, "other_text", "tile"])
        .filter(col("id") != col("other_id"))
        .groupBy(
            least(*id_columns).alias("left_id"), greatest(*id_columns).alias("right_id")
        )
        .agg(F.min("edit_distance").alias("edit_distance"))
    )


def _get_latest_verdicts(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    normalized = reviews.withColumns(
        {"left_id": least(*_PAIR_KEYS), "right_id": greatest(*_PAIR_KEYS)}
    )
    verdicts = normalized.filter(isnotnull("same_place"))
    for id_column in _PAIR_KEYS:
        verdicts = semi_join(
            verdicts, listings.select(col("id").alias(id_column)), [id_column]
        )
    return materialize(latest_by_key(verdicts, _PAIR_KEYS, ["queued_at", "review_id"]))


def build_same_place_edges(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between ids matched by manual review or, if unreviewed, by similar name.

    Not all pairs are generated. An id that is in no rejected pair matches every id with the same
    or a similar name, so it can represent all ids with its name. Ids are paired individually only
    when every id with that name is in a rejected pair.
    """
    verdicts = _get_latest_verdicts(reviews, listings)
    rejected_pairs = verdicts.filter("NOT same_place")
    listing_names = _prepare_listing_names(listings, MIN_NAME_LENGTH)
    disputed_ids = rejected_pairs.select(explode(array(*_PAIR_KEYS)).alias("id"))
    hubs = (
        anti_join(listing_names, disputed_ids, ["id"])
        .groupBy(*_NAME_KEYS)
        .agg(F.min("id").alias("hub"))
    )
    with_hub = materialize(
        lookup_join(listing_names, hubs, _NAME_KEYS).withColumn(
            "hub", coalesce("hub", "id")
        )
    )
    similar_pairs = _build_id_pairs(with_hub.filter("id = hub").drop("hub"), MAX_EDITS)
    return (
        anti_join(similar_pairs.select(*_PAIR_KEYS), rejected_pairs, _PAIR_KEYS)
        .union(verdicts.filter("same_place").select(*_PAIR_KEYS))
        .union(with_hub.select("id", "hub"))
        .toDF("a", "b")
    )


def group_by_shared_contacts(curated: DataFrame) -> DataFrame:
    """Group ids into connected components by shared phone numbers and websites.

    Each id is linked only to the smallest id with the same phone number or website, so a contact
    shared by n listings produces n edges instead of n^2.
    """
    listings = curated.filter(has_text("id"))
    # Website keys contain a dot and phone keys do not, so the two cannot collide.
    contact = explode(array(phone_key("phone"), site_key("website_url"))).alias(
        "contact"
    )
    contacts = materialize(listings.select("id", contact).filter(isnotnull("contact")))
    id_ranges = contacts.groupBy("contact").agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    shared_contacts = id_ranges.filter(col("b") < col("last"))
    edges = lookup_join(
        contacts, shared_contacts, ["contact"], "inner"
    ).withColumnRenamed("id", "a")

    members = connected_components(edges).withColumnRenamed("node", "id")
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(members, groups, ["component"])
    return (
        listings.select("id")
        .distinct()
        .join(grouped, "id", "left")
        .select(
            "id",
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
