"""Cleaning rules: raw rows to clean listing rows, one per item and snapshot day.

The job decodes each payload once with an explicit schema, validates it,
derives the typed columns, and keeps the lowest-id valid row per key. All steps
are narrow projections except the dedup, which is one aggregation on the key:
``min_by`` runs a partial aggregate on the map side, so a listing repeated
thousands of times within a day (a promoted item) is pre-combined before the
shuffle instead of landing whole in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import leading_date, strict_date
from pricelens.functions.labels import normalize_condition, price_bucket
from pricelens.functions.money import parse_money
from pricelens.functions.payload import object_fields, record_from_fields, unwrap_payload
from pricelens.schemas import CLEAN_COLUMNS, LISTING_KEY, MONEY

# Rejection reasons, in the order they are tested.
BAD_PAYLOAD = "bad_payload"
MISSING_ITEM_ID = "missing_item_id"
BAD_PRICE = "bad_price"
BAD_SNAPSHOT_DATE = "bad_snapshot_date"
REASONS = [BAD_PAYLOAD, MISSING_ITEM_ID, BAD_PRICE, BAD_SNAPSHOT_DATE]


def _computed_once(df: DataFrame, **exprs) -> DataFrame:
    """Adds columns through a one-row ``inline``, so each JSON parse runs once per row.

    The optimizer would otherwise push later filters below the projection and
    copy the parse into every predicate that reads a parsed field; predicates
    on a generator's output stay above it.
    """
    one = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select("*", F.inline(one))


def decode_payload(raw: DataFrame) -> DataFrame:
    """Adds ``payload`` (the raw JSON with one string layer removed), ``fields`` and ``is_object``.

    ``fields`` maps each top-level field to its value text; it is null unless
    the payload is one JSON object.
    """
    payload = unwrap_payload(F.col("raw_json"))
    parsed = _computed_once(raw, payload=payload, fields=object_fields(payload))
    return parsed.withColumn("is_object", F.col("fields").isNotNull())


def decode_raw(raw: DataFrame) -> DataFrame:
    """Adds ``payload`` (unwrapped text), ``fields``, ``is_object`` and ``rec`` (the staged record as text)."""
    return decode_payload(raw).withColumn("rec", F.when(F.col("is_object"), record_from_fields(F.col("fields"))))


def rejection_reason() -> Column:
    """The first failing check of a decoded row, or null when the row is valid."""
    rec = F.col("rec")
    return (
        F.when(~F.col("is_object"), F.lit(BAD_PAYLOAD))
        .when(F.coalesce(rec["item_id"], F.lit("")) == "", F.lit(MISSING_ITEM_ID))
        .when(parse_money(rec["price"]).isNull(), F.lit(BAD_PRICE))
        .when(strict_date(rec["snapshot_date"]).isNull(), F.lit(BAD_SNAPSHOT_DATE))
    )


def validate(raw: DataFrame) -> DataFrame:
    """Decoded raw rows with a ``reason`` column, null for valid rows."""
    return decode_raw(raw).withColumn("reason", rejection_reason())


def derive_columns(decoded: DataFrame, *more: Column) -> DataFrame:
    """Typed clean columns from a decoded row, and ``more``; ``id`` is the raw row's id.

    A total too large for its type is null.
    """
    rec = F.col("rec")
    price = parse_money(rec["price"])
    shipping = F.coalesce(parse_money(rec["shipping_cost"]), F.lit(0).cast(MONEY))
    return decoded.select(
        F.col("id"),
        rec["item_id"].alias("item_id"),
        rec["listing_title"].alias("listing_title"),
        rec["category"].alias("category"),
        price.alias("price"),
        shipping.alias("shipping_cost"),
        (price + shipping).try_cast(MONEY).alias("total_price"),
        normalize_condition(rec["condition"]).alias("condition"),
        rec["seller_location"].alias("seller_location"),
        leading_date(rec["item_creation_date"]).alias("item_creation_date"),
        strict_date(rec["snapshot_date"]).alias("snapshot_date"),
        price_bucket(price).alias("price_bucket"),
        *more,
    )


def split_valid(raw: DataFrame):
    """``(valid, rejected)``: valid rows with typed columns, rejected raw rows with a reason."""
    checked = validate(raw)
    valid = derive_columns(checked.where(F.col("reason").isNull()))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "id", "item_id", "raw_json", "scraped_at", "load_date", "reason"
    )
    return valid, rejected


def dedup_first(valid: DataFrame, key=LISTING_KEY) -> DataFrame:
    """One row per key: the row with the lowest ``id`` wins."""
    others = [c for c in valid.columns if c not in key]
    return (
        valid.groupBy(*key)
        .agg(F.min_by(F.struct(*others), F.col("id")).alias("w"))
        .select(*key, "w.*")
        .select(*[c for c in valid.columns])
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Validate, parse and deduplicate raw rows into clean listing rows (no load time)."""
    valid, _ = split_valid(raw)
    return dedup_first(valid).select(*CLEAN_COLUMNS)


def new_keys_only(batch: DataFrame, existing: DataFrame, key=LISTING_KEY) -> DataFrame:
    """Drops incoming rows whose key the clean table already holds."""
    return batch.join(existing.select(*key), on=key, how="left_anti")


def scan_raw_day(raw: DataFrame, run_date: str) -> DataFrame:
    """Raw rows loaded on ``run_date``, whatever their snapshot date; prunes ``load_date`` partitions."""
    return raw.where(F.col("load_date") == F.lit(run_date).cast("date"))
