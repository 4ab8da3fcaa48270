"""Schemas of the tables and of the JSON documents the pipeline reads.

Every JSON read goes through one of these explicit schemas; nothing is inferred.
"""

from pyspark.sql import types as T

# Names of the eleven fields of a staged listing record, in file order.
STAGED_FIELDS = [
    "item_id",
    "listing_title",
    "category",
    "price",
    "currency",
    "shipping_cost",
    "condition",
    "seller_location",
    "item_creation_date",
    "snapshot_date",
    "scraped_at",
]

# A raw payload is read with this explicit schema: each top-level field name
# to its value as text. A JSON number (shipping_cost may be the number 0) reads
# as its text, JSON null as null, and unknown fields are kept for the audits.
PAYLOAD_SCHEMA = T.MapType(T.StringType(), T.StringType())

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_order", T.IntegerType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# The part of a search response body that the extractor reads.
PAGE_ITEM = T.StructType(
    [
        T.StructField("itemId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField(
            "price",
            T.StructType([T.StructField("value", T.StringType()), T.StructField("currency", T.StringType())]),
        ),
        T.StructField(
            "shippingOptions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "shippingCost",
                            T.StructType([T.StructField("value", T.StringType())]),
                        )
                    ]
                )
            ),
        ),
        T.StructField("condition", T.StringType()),
        T.StructField("itemLocation", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("itemCreationDate", T.StringType()),
    ]
)

PAGE_BODY = T.StructType([T.StructField("itemSummaries", T.ArrayType(PAGE_ITEM))])

STAGED_LINES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_LISTINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("load_date", T.DateType()),
    ]
)

MONEY = T.DecimalType(18, 2)

# The clean table without its load time, as produced by the cleaning rules.
CLEAN_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("listing_title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("shipping_cost", MONEY),
    T.StructField("total_price", MONEY),
    T.StructField("condition", T.StringType()),
    T.StructField("seller_location", T.StringType()),
    T.StructField("item_creation_date", T.DateType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("price_bucket", T.StringType()),
]
CLEAN_LISTINGS = T.StructType(CLEAN_FIELDS)
LISTING_HISTORY = T.StructType(CLEAN_FIELDS + [T.StructField("scraped_at", T.TimestampNTZType())])

CLEAN_COLUMNS = [f.name for f in CLEAN_FIELDS]
HISTORY_COLUMNS = CLEAN_COLUMNS + ["scraped_at"]

STAGED_OUTPUT_COLUMNS = ["run_id", "ordinal"] + STAGED_FIELDS
STAGED_RECORDS = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("ordinal", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in STAGED_FIELDS]
)

# Key of the clean table.
LISTING_KEY = ["item_id", "snapshot_date"]
