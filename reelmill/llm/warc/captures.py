"""Group WARC records into captures: a response, revisit or resource with its requests and metadata.

Crawlers link the records of a capture through WARC-Concurrent-To in either direction, sometimes transitively and
sometimes across files. Links are therefore traversed in both directions with iterative joins until convergence.

Records are deduplicated by record id. A request or metadata record linked to several captures is assigned to the
nearest one, with ties broken by the smallest id. One that is not linked to any becomes its own capture, with a null
response. Other record types, such as warcinfo, are ignored. Empty input produces no captures.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmill.operators.joins import salted_join
from reelmill.sources.scratch import MaterializedStep, materialize

PRIMARY_TYPES = ("response", "revisit", "resource")
AUXILIARY_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, records_per_row: int = 1_000) -> DataFrame:
    """Return one nested row per capture: capture_id, part, target_uri, date, response, requests and metadata.

    A capture with more than `records_per_row` request and metadata records is split into several rows of roughly
    that size. The response is always in part 0, which is the only part of a capture within the limit.
    """
    records = materialize(records)
    primary, auxiliary = (
        records.filter(col("record_type").isin(*types))
        for types in (PRIMARY_TYPES, AUXILIARY_TYPES)
    )
    assignments = _resolve_capture_ids(primary, auxiliary)
    part_counts = assignments.groupBy("capture_id").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    oversized = materialize(part_counts.filter("parts > 1"))
    assigned = salted_join(
        salted_join(auxiliary, assignments, ["record_id"]),
        oversized,
        ["capture_id"],
        "left",
        skew_from=assignments,
    )
    part = pmod(xxhash64("record_id"), coalesce("parts", lit(1))).cast("int")
    capture_records = primary.withColumns(
        {"capture_id": col("record_id"), "part": lit(0)}
    ).unionByName(assigned.withColumn("part", part).drop("parts"))

    def collect_records(record_type: str, *fields: str) -> Column:
        return sort_array(
            collect_set(
                when(col("record_type") == record_type, struct("record_id", *fields))
            )
        )

    is_primary = col("record_type").isin(*PRIMARY_TYPES)
    response_fields = (
        "record_id",
        "record_type",
        "refers_to",
        "http_head",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    return (
        capture_records.groupBy("capture_id", "part")
        .agg(
            F.max(struct(is_primary, "target_uri", "date")).alias("about"),
            F.max(when(is_primary, struct(*response_fields))).alias("response"),
            array_distinct(collect_records("request", "http_head", "payload")).alias(
                "requests"
            ),
            array_distinct(collect_records("metadata", "payload")).alias("metadata"),
        )
        .select(
            "capture_id",
            "part",
            "about.target_uri",
            "about.date",
            "response",
            "requests",
            "metadata",
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`: the response and metadata of the capture that a revisit refers to, if present in `captures`."""
    captures = materialize(captures)
    revisits = captures.withColumn("wanted", col("response.refers_to")).filter(
        "wanted IS NOT NULL"
    )
    originals = captures.filter("response IS NOT NULL").select(
        col("capture_id").alias("wanted"),
        struct("response", "metadata").alias("original"),
    )
    referenced = materialize(
        originals.join(
            materialize(revisits.select("wanted").distinct()), "wanted", "left_semi"
        )
    )
    resolved = salted_join(revisits, referenced, ["wanted"], "left").drop("wanted")
    return captures.filter("response.refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _resolve_capture_ids(primary: DataFrame, auxiliary: DataFrame) -> DataFrame:
    """Map each auxiliary record_id to its capture_id. Only ids are shuffled, and each iteration advances one hop."""
    outgoing = auxiliary.selectExpr("record_id", "explode(concurrent_to) AS other")
    incoming = primary.union(auxiliary).selectExpr(
        "explode(concurrent_to) AS named", "record_id AS other"
    )
    edges = outgoing.union(incoming)
    frontier = primary.select(
        col("record_id").alias("other"), col("record_id").alias("capture_id")
    ).distinct()
    unresolved = auxiliary.select("record_id")
    resolved_dfs = []
    while True:
        candidates = salted_join(edges, frontier, ["other"]).select(
            "record_id", "capture_id", lit(False).alias("waits")
        )
        step = MaterializedStep(
            candidates.unionByName(
                unresolved.withColumn("waits", lit(True)), allowMissingColumns=True
            )
            .groupBy("record_id")
            .agg(
                F.min("capture_id").alias("capture_id"), bool_or("waits").alias("waits")
            )
            .filter("waits")
            .drop("waits"),
            attached=count("capture_id"),
        )
        if step.measures["attached"] in (0, step.count):
            remaining = step.rows.select(
                "record_id", coalesce("capture_id", "record_id").alias("capture_id")
            )
            return reduce(DataFrame.union, resolved_dfs, remaining)
        resolved_dfs.append(step.rows.filter("capture_id IS NOT NULL"))
        frontier = resolved_dfs[-1].withColumnRenamed("record_id", "other")
        unresolved = step.rows.filter("capture_id IS NULL").select("record_id")
        edges = materialize(salted_join(edges, unresolved, ["record_id"], "left_semi"))
