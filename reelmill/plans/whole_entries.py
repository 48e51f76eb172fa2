"""Harvest raw API responses, preserving each full JSON entry, including keys and values outside the fixed schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    parse_json,
    posexplode,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from reelmill.functions.json_values import get_json_field, to_variant_leaf_schema, typed
from reelmill.operators.dedup import first_per_key
from reelmill.operators.joins import find_new_rows
from reelmill.operators.listings import within_page_limit
from reelmill.plans.harvest import to_documents, with_doc_ids
from reelmill.schemas import BOOLEAN, LISTED_MOVIE, LONG, build_struct
from reelmill.sources.document_store import DocumentStore
from reelmill.sources.export import with_parsed_documents

_ORDER = ("answer_id", "slot")


def harvest_raw_entries(store: DocumentStore, responses: DataFrame) -> dict:
    """Append the first entry for each new id in `responses` (answer_id, run_date, page, body) to the store.

    Each document holds the entry's correctly typed fields, plus the full entry as JSON in `entry`, which is what
    gets exported. Credits are added separately by `backfill_credits`.
    """
    first_entries = first_per_key(parse_listed_entries(responses), ["id"], _ORDER)
    new_entries = with_doc_ids(
        store, find_new_rows(first_entries, store.known_ids(), ["id"]), _ORDER
    )
    fields = try_variant_get(
        parse_json("entry"), "$", to_variant_leaf_schema(LISTED_MOVIE).simpleString()
    )
    movies = new_entries.withColumn("fields", fields).select(
        "doc_id",
        "run_date",
        "entry",
        *(
            typed(col("fields")[field.name], field.dataType).alias(field.name)
            for field in LISTED_MOVIE
        ),
    )
    return store.append(to_documents(movies))


def parse_listed_entries(responses: DataFrame) -> DataFrame:
    """Extract entries with an integer id from responses that are a single valid JSON object and report no failure."""
    page_schema = build_struct(success=VariantType(), results=ArrayType(VariantType()))
    pages = with_parsed_documents(responses.filter(within_page_limit()), page_schema)
    failed = typed(col("document.success"), BOOLEAN).eqNullSafe(False)
    entries = pages.select(
        "answer_id",
        "run_date",
        posexplode(when(~failed, col("document.results"))).alias("slot", "entry"),
    )
    with_ids = entries.withColumns(
        {
            "id": typed(get_json_field(col("entry"), "id"), LONG),
            "entry": to_json("entry"),
        }
    )
    return with_ids.filter(isnotnull("id"))
