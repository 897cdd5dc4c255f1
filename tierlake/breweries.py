"""Schema and settings for the brewery directory, the default dataset for the jobs."""

from tierlake.spec import CuratedColumn, DatasetSpec

# Source record schema, with fields in the order the feeds send them.
RECORD_FIELDS = {
    "id": "string",
    "name": "string",
    "brewery_type": "string",
    "address_1": "string",
    "address_2": "string",
    "address_3": "string",
    "city": "string",
    "state_province": "string",
    "postal_code": "string",
    "country": "string",
    "longitude": "double",
    "latitude": "double",
    "phone": "string",
    "website_url": "string",
    "state": "string",
    "street": "string",
}
OPTIONAL_FIELDS = ("address_2", "address_3", "phone", "website_url")
REQUIRED_FIELDS = tuple(name for name in RECORD_FIELDS if name not in OPTIONAL_FIELDS)
ADDRESS_LINES = ("address_1", "address_2", "address_3")

# The brewery types that feeds are expected to use.
COMMON_TYPES = (
    "micro",
    "brewpub",
    "planning",
    "nano",
    "taproom",
    "closed",
    "regional",
    "contract",
    "cidery",
    "large",
)

# Default value for listings with no country.
UNKNOWN = "Unknown"

# Maximum page size that a feed supports; the daily run requests this size.
DAILY_PAGE_SIZE = 200

BREWERIES = DatasetSpec(
    fields=RECORD_FIELDS,
    columns=(
        CuratedColumn("id"),
        CuratedColumn("name"),
        CuratedColumn("brewery_type"),
        CuratedColumn("address", sources=ADDRESS_LINES),
        CuratedColumn("city"),
        CuratedColumn("state"),
        CuratedColumn("postal_code"),
        CuratedColumn("country", default=UNKNOWN),
        CuratedColumn("longitude"),
        CuratedColumn("latitude"),
        CuratedColumn("phone"),
        CuratedColumn("website_url"),
    ),
    keys=("id",),
    partition_by=("country",),
    group_by=("brewery_type", "country"),
    counted="id",
    count_name="brewery_count",
)
