"""Document store maintenance: deduplicate movies and backfill late-arriving credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from reelmill.functions.nested import has_items, size_or_zero
from reelmill.operators.credits import CREDIT_LISTS, attach_credits
from reelmill.operators.joins import salted_join, find_new_rows
from reelmill.schemas import DOCUMENT, LONG, build_struct
from reelmill.sources.scratch import MaterializedStep
from reelmill.sources.versioned import VersionedTable

REMOVED_DOCUMENT = build_struct(DOCUMENT, kept_doc_id=LONG)


def compact_store(store: VersionedTable, archive_table: VersionedTable) -> int:
    """Deduplicate the store by id, keeping the lowest `doc_id`, and return the number of duplicates removed.

    All documents with a null id are kept. Duplicates are appended to `archive_table` before the store is
    overwritten, so an interrupted run loses no data.
    """
    documents = store.read()
    duplicate_ids = MaterializedStep(
        documents.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("doc_id").alias("kept_doc_id"), (count("*") - 1).alias("surplus"))
        .filter(col("surplus") > 0),
        surplus=F.sum("surplus"),
    )
    if not duplicate_ids.count:
        return 0
    joined_df = salted_join(
        documents, duplicate_ids.rows.drop("surplus"), ["id"], "left"
    )
    is_retained = col("doc_id") == coalesce("kept_doc_id", "doc_id")
    archive_table.append(
        find_new_rows(
            joined_df.filter(~is_retained), archive_table.read(), ["doc_id", "id"]
        )
    )
    store.replace(joined_df.filter(is_retained))
    duplicate_ids.discard()
    return duplicate_ids.measures["surplus"]


def backfill_credits(store: VersionedTable, responses: DataFrame) -> DataFrame:
    """Backfill null or empty cast and crew lists from each movie's latest response, leaving populated lists unchanged.

    Returns the updated documents with the number of cast and crew members added to each.
    """
    incomplete_df = store.read().filter(
        ~has_items("cast_list") | ~has_items("crew_list")
    )
    missing_flags = incomplete_df.select(
        "doc_id",
        "id",
        *((~has_items(name)).alias(f"lacks_{name}") for name in CREDIT_LISTS),
    )
    backfill_columns = [
        when(col(f"lacks_{name}"), col(name)).alias(f"new_{name}")
        for name in CREDIT_LISTS
    ]
    updates = MaterializedStep(
        attach_credits(missing_flags.filter(isnotnull("id")), responses)
        .select("doc_id", "id", *backfill_columns)
        .filter(isnotnull("new_cast_list") | isnotnull("new_crew_list"))
    )

    def apply_updates(documents: DataFrame) -> DataFrame:
        joined_df = documents.join(updates.rows.drop("id"), "doc_id", "left")
        return joined_df.withColumns(
            {name: coalesce(f"new_{name}", name) for name in CREDIT_LISTS}
        )

    if updates.count:
        store.update(
            lambda documents: documents.join(updates.rows, "doc_id", "left_semi"),
            apply_updates,
        )
    return updates.rows.select(
        "doc_id",
        "id",
        size_or_zero("new_cast_list").alias("cast_added"),
        size_or_zero("new_crew_list").alias("crew_added"),
    )
