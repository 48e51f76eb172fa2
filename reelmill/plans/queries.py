"""Query wrappers that run the batch jobs against a directory of input tables.

Each query runs its job on copies in the checkpoint directory and returns a flattened view of the output.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import MapType, VariantType

from reelmill.functions.json_values import (
    DATE_WRAPPER,
    json_type,
    get_json_field,
    to_variant_leaf_schema,
    typed,
)
from reelmill.operators.credits import flatten_credits
from reelmill.operators.joins import salted_join
from reelmill.operators.listings import listings
from reelmill.plans.actor_export import (
    export_actor_csv,
    read_actor_csv,
    read_own_actor_csv,
)
from reelmill.plans.bulk_import import write_import_files
from reelmill.plans.catch_up import LEDGER_SCHEMA, catch_up
from reelmill.plans.daily import DailyJob
from reelmill.plans.date_typing import needs_date_typing, type_dates_of_runs
from reelmill.plans.declared_types import with_declared_types, write_declared
from reelmill.plans.graph_upkeep import merge_spellings, repair_graph
from reelmill.plans.graph_variants import CrewGraph, IdGraph
from reelmill.plans.harvest import (
    Landed,
    append_entries,
    select_new_entries,
    harvest,
    with_doc_ids,
)
from reelmill.plans.id_screen import IdFingerprintIndex
from reelmill.plans.incremental import run_increment
from reelmill.plans.layout import (
    read_partitioned_movies,
    summarize_layout,
    write_partitioned_movies,
)
from reelmill.plans.metrics_refresh import METRICS, refresh_metrics
from reelmill.plans.recovery_drill import run_with_simulated_crashes
from reelmill.plans.republish import republish
from reelmill.plans.store_upkeep import (
    REMOVED_DOCUMENT,
    backfill_credits,
    compact_store,
)
from reelmill.plans.whole_entries import harvest_raw_entries
from reelmill.plans.withdrawal import withdraw
from reelmill.schemas import (
    DATE_COLUMNS,
    JSON_KEYS,
    JSON_MOVIE,
    LONG,
    TEXT,
    TRIMMED_RESPONSE,
    build_struct,
)
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.export import (
    OWN_COLUMNS,
    read_export,
    with_parsed_documents,
    write_export,
)
from reelmill.sources.graph_store import (
    ACTED_IN_TYPE,
    ACTOR_LABEL,
    MOVIE_LABEL,
    GraphStore,
    union_nodes,
    explode_edge_endpoints,
)
from reelmill.sources.lake import Lake, type_snapshot_dates
from reelmill.sources.scratch import scratch_path
from reelmill.sources.tables import read_table, read_tables, table_path
from reelmill.sources.trial import (
    temp_database_name,
    create_temp_graph,
    create_temp_store,
    create_temp_table,
    create_temp_warehouse,
    write_temp_table,
)
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.warehouse import Warehouse

DEFAULT_RUN_DATE = datetime.date(2024, 3, 1)


def daily_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job for all landed dates and return the resulting actor CSV rows."""
    job = _create_daily_job(spark, data_dir)
    job.run()
    return read_own_actor_csv(spark, job.csv_path)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the daily job twice, then return each id's warehouse row count and, if new, its date added."""
    job = _create_daily_job(spark, data_dir)
    stored_ids = job.store.read().select(
        "id", lit(None).cast("date").alias("day"), lit(False).alias("published")
    )
    movies = run_with_simulated_crashes(
        spark, data_dir, job.root, job.warehouse.database
    ).warehouse.read()
    return (
        stored_ids.union(movies.select("id", col("created_at").cast("date"), lit(True)))
        .groupBy("id")
        .agg(
            count_if("published").alias("copies"),
            when(bool_and("published"), F.min("day")).alias("added_on"),
        )
    )


def incremental_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed dates into the warehouse and graph, and return the rows added to each `target`."""
    job = _create_daily_job(spark, data_dir)
    graph = job.graph.start_from(data_dir)
    existing_movies = read_table(spark, data_dir, "warehouse_movies")
    start_version = graph.edges.version
    job.warehouse.publish(existing_movies)
    run_increment(job)
    new_movies = (
        job.warehouse.read()
        .select("id", "title")
        .exceptAll(existing_movies.select("id", "title"))
    )
    new_edges = graph.edges.read_since(start_version).withColumn("target", lit("graph"))
    return new_movies.select(lit("warehouse").alias("target"), "*").unionByName(
        new_edges, allowMissingColumns=True
    )


def harvest_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new movies from the listings to the store and return them with a summary of their credits."""
    store = create_temp_store(spark, data_dir)
    start_version = store.version
    harvest(store, Landed.read(spark, data_dir))
    return store.read_since(start_version).select(
        "id",
        "title",
        "release_date_text",
        "created_at_text",
        _size("cast"),
        _size("crew"),
        array_join("cast_list.original_name", "|").alias("cast_names"),
        array_join("crew_list.job", "|").alias("crew_jobs"),
    )


def harvest_keep_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest with ids deduplicated only against the store, and return each inserted entry's feed position."""
    store = create_temp_store(spark, data_dir)
    landed = Landed.read(spark, data_dir, credits=False)
    start_version = store.version
    new_entries = with_doc_ids(
        store, select_new_entries(store, landed.page_ids, keep_repeats=True)
    )
    append_entries(store, landed, new_entries)
    inserted_df = store.read_since(start_version).join(new_entries.drop("id"), "doc_id")
    return inserted_df.select("feed_id", "run_date", "page", "slot", "id", "title")


def harvest_backfill_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all landed run dates and return the ledger of read and insert counts per date."""
    ledger = create_temp_table(spark, "ledger", LEDGER_SCHEMA)
    catch_up(
        create_temp_store(spark, data_dir),
        ledger,
        Landed.read(spark, data_dir, credits=False),
    )
    return ledger.read()


def credits_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's latest cast and crew as one flat table."""
    return write_temp_table(
        flatten_credits(
            read_table(spark, data_dir, "credit_responses", TRIMMED_RESPONSE)
        ),
        "credits",
    )


def type_run_dates(
    spark: SparkSession, data_dir: str, run_date: datetime.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Parse the date strings in one run's documents and return every document's dates and parsing outcome."""
    store = create_temp_store(spark, data_dir)
    pending_df = (
        store.read()
        .filter(needs_date_typing([run_date]))
        .select("doc_id", lit(True).alias("was_due"))
    )
    type_dates_of_runs(store, [run_date])
    outcome = when(isnull("was_due"), "untouched").when(
        isnull("release_date_text"), "typed"
    )
    return (
        store.read()
        .join(pending_df, "doc_id", "left")
        .withColumn("outcome", outcome.otherwise("bad_release"))
        .select(
            "doc_id", *DATE_COLUMNS, "created_at_text", "release_date_text", "outcome"
        )
    )


def export_store_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON Lines and return selected fields read back from the export."""
    path = scratch_path(spark, "export")
    write_export(read_table(spark, data_dir, "stored_movies"), path)
    document = col("document")
    created, released = (document[name] for name in DATE_COLUMNS)
    created_time, release_time = (
        typed(get_json_field(date, DATE_WRAPPER), TEXT) for date in (created, released)
    )
    read_schema = build_struct(
        **{
            key: JSON_MOVIE[key].dataType
            for key in ("id", "title", "overview", "cast", *DATE_COLUMNS)
        }
    )
    return with_parsed_documents(
        read_export(spark, path), to_variant_leaf_schema(read_schema)
    ).select(
        typed(document["id"], LONG).alias("id"),
        typed(document["title"], TEXT).alias("title"),
        typed(document["overview"], TEXT).alias("overview"),
        array_size(document["cast"]).alias("cast_size"),
        coalesce(created_time, typed(created, TEXT)).alias("created_value"),
        coalesce(release_time, typed(released, TEXT)).alias("release_value"),
        (
            created_time.isNotNull().cast("int") + release_time.isNotNull().cast("int")
        ).alias("wrapped_dates"),
    )


def export_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export lines into the lake and return every line, loaded or rejected, with its status."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    lake.load_lines(read_table(spark, data_dir, "export_lines"))
    return lake.lines().select(
        "line_id", "status", "id", "title", "vote_count", _size("cast"), *DATE_COLUMNS
    )


def warehouse_create_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse from one snapshot, overwrite it with the next, and return the table."""
    warehouse = create_temp_warehouse(spark)
    warehouse.publish(read_table(spark, data_dir, "warehouse_movies"))
    warehouse.publish(type_snapshot_dates(read_table(spark, data_dir, "lake_movies")))
    department = get("cast_list", 0)["known_for_department"].alias("first_department")
    return warehouse.read().select(
        "id",
        "title",
        "media_type",
        "vote_count",
        *DATE_COLUMNS,
        _size("cast"),
        department,
    )


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same lake batch to the warehouse twice and return the table. The second append is a no-op."""
    warehouse = create_temp_warehouse(spark)
    warehouse.publish(read_table(spark, data_dir, "warehouse_movies"))
    batch = type_snapshot_dates(read_table(spark, data_dir, "lake_movies"))
    warehouse.append(batch, "lake_movies")
    warehouse.append(batch, "lake_movies")
    return warehouse.read().select("id", "title", *DATE_COLUMNS, _size("cast"))


def store_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse any remaining date strings, republish the full store, and return the warehouse table."""
    catalogue = Catalogue(spark, scratch_path(spark, "republish"), temp_database_name())
    catalogue.store.start_from(table_path(data_dir, "stored_movies"))
    republish(catalogue)
    return catalogue.warehouse.read().select(
        "id",
        "title",
        "original_title",
        "vote_count",
        *DATE_COLUMNS,
        _size("cast"),
        _size("crew"),
    )


def conform_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake with all numbers cast to double and return the rows with lossy conversions flagged."""
    converted_df = with_declared_types(read_table(spark, data_dir, "lake_movies"))
    write_declared(converted_df, scratch_path(spark, "declared"))
    first_genre = get("genre_ids", 0).alias("first_genre")
    return converted_df.select(
        "source_id",
        "id",
        "id_exact",
        "vote_count",
        first_genre,
        *DATE_COLUMNS,
        "bad_dates",
    )


def warehouse_day_type_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition and sort the warehouse rows for lookups by creation day and media type, and summarize the result."""
    path = scratch_path(spark, "layout")
    write_partitioned_movies(read_table(spark, data_dir, "warehouse_movies"), path)
    return summarize_layout(read_partitioned_movies(spark, path))


def refresh_movie_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest listing metrics into the warehouse and return each row labeled updated, inserted or kept."""
    warehouse = create_temp_warehouse(spark)
    movies, pages = read_tables(spark, data_dir, "warehouse_movies", "feed_pages")
    actions = refresh_metrics(movies, pages, warehouse)
    merged_df = warehouse.read().select("id", "title", *METRICS)
    return salted_join(merged_df, actions, ["id"], "left").fillna({"action": "kept"})


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store by movie id and return each retained document with its count of removed duplicates."""
    store = create_temp_store(spark, data_dir)
    archive_table = create_temp_table(spark, "removed", REMOVED_DOCUMENT)
    compact_store(store, archive_table)
    counts = (
        archive_table.read()
        .groupBy(col("kept_doc_id").alias("doc_id"))
        .agg(count("*").alias("removed"))
    )
    return (
        store.read()
        .select("doc_id", "id", "title")
        .join(counts, "doc_id", "left")
        .fillna({"removed": 0})
    )


def backfill_missing_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing cast and crew lists from late-arriving responses and return the updated documents."""
    responses = read_table(spark, data_dir, "credit_responses", TRIMMED_RESPONSE)
    return backfill_credits(create_temp_store(spark, data_dir), responses)


def keep_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store new entries from raw responses, preserving unknown fields, and return one row per field as exported."""
    store = create_temp_store(spark, data_dir)
    path = scratch_path(spark, "export")
    start_version = store.version
    harvest_raw_entries(
        store,
        read_table(spark, data_dir, "service_pages").filter(isnotnull("http_status")),
    )
    write_export(store.read(), path)
    documents = with_parsed_documents(
        read_export(spark, path), MapType(TEXT, VariantType())
    )
    keyed_documents = documents.select(
        typed(col("document")["id"], LONG).alias("id"), "document"
    )
    new_documents = keyed_documents.join(
        store.read_since(start_version).select("id"), "id", "left_semi"
    )
    fields = new_documents.select("id", explode("document").alias("field", "value"))
    return fields.filter(
        ~col("field").isin([JSON_KEYS[name] for name in OWN_COLUMNS])
    ).select(
        "id",
        "field",
        json_type(col("value")).alias("json_type"),
        typed(col("value"), TEXT).alias("text_value"),
        coalesce(to_json("value"), lit("null")).alias("value_json"),
    )


def withdraw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw adult movies from the store, warehouse and graph, and return the deletions per table."""
    catalogue = Catalogue(
        spark, scratch_path(spark, "withdrawal"), temp_database_name()
    )
    catalogue.store.start_from(table_path(data_dir, "stored_movies"))
    catalogue.warehouse.create_if_missing(table_path(data_dir, "warehouse_movies"))
    catalogue.graph.start_from(data_dir)
    movies = catalogue.store.read().unionByName(
        catalogue.warehouse.read(), allowMissingColumns=True
    )
    return withdraw(catalogue, movies.filter("adult"))


def stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fingerprint index of the stored ids and check every listed id against it."""
    index = IdFingerprintIndex(spark, scratch_path(spark, "id-summary"))
    index.add(read_table(spark, data_dir, "stored_movies"))
    return index.screen(listings(read_table(spark, data_dir, "feed_pages")))


def actor_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actor CSV from the warehouse table and return its rows."""
    path = scratch_path(spark, "actors")
    export_actor_csv(_register_input_warehouse(spark, data_dir), path)
    return read_own_actor_csv(spark, path)


def graph_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the graph, restore missing nodes, and return every node with its degree."""
    graph = create_temp_graph(spark, data_dir)
    repair_graph(graph)
    degrees = (
        explode_edge_endpoints(graph.edges.read())
        .groupBy("kind", "name")
        .agg(count("*").alias("degree"))
    )
    return (
        union_nodes(graph.movies.read(), graph.actors.read())
        .join(degrees, ["kind", "name"], "left")
        .fillna(0)
    )


def graph_merge_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each actor's spelling variants into one node and return the merged actors' spelling and title counts."""
    graph = create_temp_graph(spark, data_dir)
    aliases = merge_spellings(graph)
    spelling_counts = aliases.groupBy(col("preferred").alias("actor")).agg(
        (count("*") + 1).alias("spellings")
    )
    title_counts = graph.edges.read().groupBy("actor").agg(count("*").alias("titles"))
    return spelling_counts.join(title_counts, "actor", "left").fillna(0)


def crew_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crew graph from the warehouse and return its edges."""
    graph = CrewGraph(spark, scratch_path(spark, "crew-graph"))
    graph.rebuild(read_table(spark, data_dir, "warehouse_movies"))
    return graph.edges.read()


def graph_keyed_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cast graph keyed by person and movie ids and return its edges with each person's name."""
    graph = IdGraph(spark, scratch_path(spark, "id-graph"))
    graph.rebuild(read_table(spark, data_dir, "credit_responses"))
    return graph.named_edges()


def graph_bulk_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as bulk import files and return its edges with their start and end node ids."""
    tables = read_tables(spark, data_dir, "movie_nodes", "actor_nodes", "acted_in")
    return write_import_files(*tables, scratch_path(spark, "import"))


def _create_daily_job(spark: SparkSession, data_dir: str) -> DailyJob:
    job = DailyJob(spark, data_dir, scratch_path(spark, "daily"), temp_database_name())
    job.store.start_from(table_path(data_dir, "stored_movies"))
    return job


def _register_input_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Register the input warehouse files in the catalog without copying them. Treat the table as read-only."""
    warehouse = create_temp_warehouse(spark)
    warehouse.create_if_missing(table_path(data_dir, "warehouse_movies"))
    return warehouse


def _size(kind: str) -> Column:
    return array_size(f"{kind}_list").alias(f"{kind}_size")
