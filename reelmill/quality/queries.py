"""Query entry points that run the data quality audits on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.date_typing import find_invalid_date_texts
from reelmill.quality.film_keys import assign_canonical_film_ids
from reelmill.quality.graph_audits import audit_graph_integrity, find_hot_keys
from reelmill.quality.harvest_audits import (
    credits_coverage,
    page_cutoffs,
    store_readiness,
)
from reelmill.quality.identity_audits import (
    find_duplicate_movies,
    find_name_variants,
    find_namesakes,
    shared_titles,
)
from reelmill.quality.stage_audits import (
    diff_snapshots,
    profile_export,
    reconcile_stages,
)
from reelmill.quality.warehouse_audits import (
    INVALID_MOVIE,
    profile_columns,
    validate_movies,
)
from reelmill.schemas import MOVIE
from reelmill.sources.tables import read_table, read_table_or_empty, read_tables
from reelmill.sources.trial import create_temp_table


def run_page_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped in each harvest run."""
    return page_cutoffs(read_table(spark, data_dir, "feed_pages"))


def credits_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether usable credits have landed for each listed movie."""
    return credits_coverage(
        *read_tables(spark, data_dir, "feed_pages", "credit_responses")
    )


def store_readiness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's documents are absent, untyped or ready. A missing store is treated as empty."""
    documents = read_table_or_empty(spark, data_dir, "stored_movies")
    return store_readiness(documents, read_table(spark, data_dir, "feed_pages"))


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored date strings that would fail strict parsing."""
    return find_invalid_date_texts(read_table(spark, data_dir, "stored_movies"))


def export_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types observed in the export."""
    return profile_export(read_table(spark, data_dir, "export_lines"))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per id across the store, export, lake and warehouse."""
    stages = read_tables(
        spark,
        data_dir,
        "stored_movies",
        "export_lines",
        "lake_movies",
        "warehouse_movies",
    )
    return reconcile_stages(*stages)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what publishing the lake would change in the warehouse."""
    return diff_snapshots(
        *read_tables(spark, data_dir, "warehouse_movies", "lake_movies")
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and distinct values of every warehouse column."""
    return profile_columns(read_table(spark, data_dir, "warehouse_movies"))


def warehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the warehouse table and return the quarantined rows."""
    clean = create_temp_table(spark, "clean", MOVIE)
    quarantine = create_temp_table(spark, "quarantine", INVALID_MOVIE)
    validate_movies(read_table(spark, data_dir, "warehouse_movies"), clean, quarantine)
    return quarantine.read().select("id", "title", "faults")


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple movies."""
    return shared_titles(read_table(spark, data_dir, "warehouse_movies"))


def actor_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actor names shared by multiple people."""
    return find_namesakes(read_table(spark, data_dir, "credit_responses"))


def actor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one actor into multiple nodes."""
    return find_name_variants(read_table(spark, data_dir, "cast_rows"))


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films entered under multiple ids."""
    return find_duplicate_movies(read_table(spark, data_dir, "warehouse_movies"))


def canonical_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every id to its canonical film id, resolving duplicates transitively."""
    return assign_canonical_film_ids(read_table(spark, data_dir, "warehouse_movies"))


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates, orphan nodes and dangling edges in the stored graph."""
    return audit_graph_integrity(
        *read_tables(spark, data_dir, "movie_nodes", "actor_nodes", "acted_in")
    )


def approx_hot_graph_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles and actors that are hot keys in the delivered cast rows."""
    return find_hot_keys(read_table(spark, data_dir, "cast_rows"))
