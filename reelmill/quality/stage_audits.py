"""Cross-stage audits from store to warehouse: schema drift, row count reconciliation and snapshot diffs."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    grouping,
    isnotnull,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, MapType, VariantType

from reelmill.functions.json_values import json_type, to_variant_leaf_schema, typed
from reelmill.functions.nested import empty_to_null
from reelmill.schemas import JSON_KEYS, LONG, MOVIE, TEXT, build_struct
from reelmill.sources.export import with_parsed_documents

COMPARED_COLUMNS = (
    "cast_list",
    "crew_list",
    "genre_ids",
    "popularity",
    "title",
    "vote_average",
    "vote_count",
)


def profile_export(lines: DataFrame) -> DataFrame:
    """Report the line count and first line id per top-level key and JSON type, and whether the schema has the key."""
    # With an inner explode, Spark would infer a filter on the document and parse every line again to evaluate it.
    members = explode_outer("document").alias("field", "value")
    return (
        with_parsed_documents(lines, MapType(TEXT, VariantType()))
        .select("line_id", members)
        .filter(isnotnull("field"))
        .groupBy("field", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .withColumn("declared", col("field").isin(*JSON_KEYS.values()))
    )


def reconcile_stages(
    store: DataFrame, lines: DataFrame, lake: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Return each id's row count per stage, and the first stage whose count differs from the previous one."""
    document = col("document")
    # Explode zero or one id instead of filtering: a filter on the document would be pushed down and repeat the parse.
    exported_id = when(document.isNotNull(), array(typed(document["id"], LONG)))
    exported = with_parsed_documents(
        lines, to_variant_leaf_schema(build_struct(id=LONG))
    ).select(explode(exported_id).alias("id"))
    stages = {"store": store, "export": exported, "lake": lake, "warehouse": warehouse}
    union_order = sorted(stages, key=lambda stage: stage != "export")
    tagged = (
        stages[stage].select("id", lit(stage).alias("stage")) for stage in union_order
    )
    first_mismatch = (
        when(col("export_rows") != col("store_rows"), "export")
        .when(col("lake_rows") != col("export_rows"), "lake")
        .when(col("warehouse_rows") != col("lake_rows"), "warehouse")
    )
    return (
        functools.reduce(DataFrame.union, tagged)
        .groupBy("id")
        .agg(
            *(
                count_if(col("stage") == stage).alias(f"{stage}_rows")
                for stage in stages
            )
        )
        .withColumn("first_gap", first_mismatch)
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in `new`, with the changed columns.

    Ids are not necessarily unique, so a column counts as changed if any of its values appears in only one snapshot.
    One grouping set per column finds these values without collecting an id's rows.
    """

    def tag_snapshot(movies: DataFrame, is_new: bool) -> DataFrame:
        values = [_to_comparable(name).alias(name) for name in COMPARED_COLUMNS]
        return movies.filter(isnotnull("id")).select(
            "id", *values, lit(is_new).alias("is_new")
        )

    grouped_column = coalesce(
        *(when(grouping(name) == 0, name) for name in COMPARED_COLUMNS)
    )
    in_old, in_new = col("in_old"), col("in_new")
    return (
        tag_snapshot(old, False)
        .union(tag_snapshot(new, True))
        .groupingSets(
            [("id", name) for name in COMPARED_COLUMNS], "id", *COMPARED_COLUMNS
        )
        .agg(
            grouped_column.alias("column"),
            bool_or(~col("is_new")).alias("in_old"),
            bool_or("is_new").alias("in_new"),
        )
        .groupBy("id")
        .agg(
            bool_or(in_old).alias("in_old"),
            bool_or(in_new).alias("in_new"),
            concat_ws(
                ",", *(_name_if_changed(name) for name in COMPARED_COLUMNS)
            ).alias("one_sided"),
        )
        .filter(col("one_sided") != "")
        .select(
            "id",
            when(~in_old, "added")
            .when(~in_new, "removed")
            .otherwise("changed")
            .alias("change"),
            when(in_old & in_new, col("one_sided")).alias("changed_columns"),
        )
    )


def _to_comparable(name: str) -> Column:
    """Hash array columns with SHA-256 to avoid shuffling the full credits. Empty arrays compare equal to null."""
    if isinstance(MOVIE[name].dataType, ArrayType):
        return unhex(sha2(to_json(empty_to_null(col(name))), 256))
    return col(name)


def _name_if_changed(name: str) -> Column:
    return when(
        bool_or((col("column") == name) & (col("in_old") != col("in_new"))), name
    )
