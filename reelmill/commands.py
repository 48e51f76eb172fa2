"""CLI command implementations. A scheduler can also call these functions directly.

The catalogue is stored under a single `root`, in the directories store, export, lake, warehouse, actors and graph.
"""

import datetime
import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelmill.functions.nested import has_items
from reelmill.graph.neighbourhood import neighbourhood as edges_around
from reelmill.learning.genres import (
    build_genre_dataset,
    rank_genres_by_frequency,
    predict_top_genre,
    train_genre_model,
)
from reelmill.learning.ratings import (
    RatingModel,
    extract_movie_features,
    build_rating_dataset,
)
from reelmill.plans import (
    graph_load,
    graph_upkeep,
    lake_import,
    metrics_refresh,
    store_upkeep,
    withdrawal,
)
from reelmill.plans.actor_export import export_actor_csv, stream_actor_csv
from reelmill.plans.bulk_import import write_import_files
from reelmill.plans.catch_up import LEDGER_SCHEMA
from reelmill.plans.catch_up import catch_up as catch_up_with_ledger
from reelmill.plans.daily import DailyJob
from reelmill.plans.date_typing import type_dates_of_runs
from reelmill.plans.fetch import Fetcher, read_landed
from reelmill.plans.harvest import Landed
from reelmill.plans.harvest import harvest as harvest_landed
from reelmill.plans.incremental import run_increment
from reelmill.plans.republish import republish as republish_store
from reelmill.plans.whole_entries import harvest_raw_entries
from reelmill.registry import QUERIES
from reelmill.schemas import TRIMMED_RESPONSE
from reelmill.sources import files
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.csv_files import write_csv
from reelmill.sources.export import read_export, stream_export
from reelmill.sources.lake import Lake
from reelmill.sources.service import ServiceClient, ServiceError
from reelmill.sources.tables import locate_table, read_table, stream_table
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.warehouse import Warehouse
from reelmill.streaming.harvest import LatestCreditsJob, NewMoviesJob
from reelmill.streaming.ingest import GraphMergeJob, start_export_ingest
from reelmill.streaming.matching import CreditMatchJob
from reelmill.streaming.monitoring import DailyTopMoviesJob, FetchHealthJob

TOKEN_ENV_VAR = "MOVIE_SERVICE_TOKEN"
MODELS = ("genres", "ratings")
STREAMS = (
    "new-movies",
    "latest-credits",
    "credit-matches",
    "fetch-health",
    "top-movies",
    "export",
    "graph",
)

Dates = Sequence[datetime.date]


def fetch(
    spark: SparkSession,
    root: str,
    landing: str,
    url: str,
    run_date: datetime.date,
    languages: Sequence[str],
    connections: int,
) -> dict:
    """Fetch a day's trending pages (one feed per language) and any of their credits missing from the store."""
    if TOKEN_ENV_VAR not in os.environ:
        raise RuntimeError(f"set {TOKEN_ENV_VAR} to the service's bearer token")
    feeds = [
        (feed_id, run_date, language) for feed_id, language in enumerate(languages, 1)
    ]
    runs = spark.createDataFrame(
        feeds, "feed_id bigint, run_date date, language string"
    )
    store = Catalogue(spark, root).store
    ids_with_credits = (
        store.read()
        .filter(has_items("cast_list") & has_items("crew_list"))
        .select("id")
    )
    fetcher = Fetcher(
        ServiceClient(url, os.environ[TOKEN_ENV_VAR]), landing, connections
    )
    report = fetcher.fetch(runs, stored=ids_with_credits.union(store.withdrawn.read()))
    if report["unanswered"]:
        raise ServiceError(
            f"{report['unanswered']} requests got no answer; the others have landed, so fetch again"
        )
    return report


def daily(
    spark: SparkSession, root: str, landing: str, run_dates: Dates | None, database: str
) -> dict:
    """Run the resumable daily pipeline on landed pages: store, export, lake, warehouse and actor CSV."""
    return DailyJob(spark, landing, root, database).run(run_dates)


def increment(
    spark: SparkSession, root: str, landing: str, run_dates: Dates | None, database: str
) -> dict:
    """Harvest the given run dates and incrementally load their movies into the warehouse and the graph."""
    return run_increment(DailyJob(spark, landing, root, database), run_dates)


def harvest(
    spark: SparkSession,
    root: str,
    landing: str,
    run_dates: Dates | None,
    keep_repeats: bool,
) -> dict:
    """Insert new movies from landed pages into the store, with their credits."""
    return harvest_landed(
        Catalogue(spark, root).store,
        Landed.read(spark, landing, run_dates),
        keep_repeats,
    )


def harvest_whole(
    spark: SparkSession, root: str, landing: str, run_dates: Dates | None
) -> dict:
    """Insert new movies from fetched pages, preserving all raw response fields, then backfill their credits."""
    store = Catalogue(spark, root).store
    responses = read_landed(spark, landing, "feed_pages").withColumnRenamed(
        "fetch_id", "answer_id"
    )
    report = harvest_raw_entries(
        store,
        responses.filter(col("run_date").isin(run_dates)) if run_dates else responses,
    )
    return report | backfill_credits(spark, root, landing)


def catch_up(spark: SparkSession, root: str, landing: str) -> None:
    """Harvest all landed dates in order, recording what each run read and inserted in a ledger table."""
    ledger = VersionedTable(spark, f"{root}/ledger", LEDGER_SCHEMA)
    catch_up_with_ledger(
        Catalogue(spark, root).store, ledger, Landed.read(spark, landing)
    )


def type_dates(
    spark: SparkSession, root: str, run_date: datetime.date, strict: bool
) -> dict:
    """Parse the date strings in one run's documents into timestamps."""
    return type_dates_of_runs(Catalogue(spark, root).store, [run_date], strict)


def republish(spark: SparkSession, root: str, database: str) -> dict:
    """Repair unparsed date strings and republish the entire store, validating row counts at every stage."""
    return {"rows": republish_store(Catalogue(spark, root, database))}


def load_export(spark: SparkSession, root: str, source: str, database: str) -> dict:
    """Overwrite the lake and warehouse with a JSON Lines export from any source, quarantining malformed lines."""
    catalogue = Catalogue(spark, root, database)
    report = catalogue.lake.load_lines(read_export(spark, source))
    catalogue.warehouse.publish(catalogue.lake.movies())
    return report


def load_lake(
    spark: SparkSession, root: str, source: str, database: str, table: str
) -> dict:
    """Idempotently append a Parquet directory of movies, in the current or legacy schema, to a warehouse table."""
    return lake_import.load_lake(
        Warehouse(spark, Catalogue(spark, root).warehouse.location, database, table),
        source,
    )


def export_actors(
    spark: SparkSession, root: str, single_file: bool, database: str
) -> dict:
    """Write the actor CSV from the warehouse table."""
    catalogue = _open_published_catalogue(spark, root, database)
    return {
        "rows": export_actor_csv(catalogue.warehouse, catalogue.csv_path, single_file)
    }


def load_graph(
    spark: SparkSession, root: str, deliveries: Sequence[str] | None
) -> dict:
    """Merge actor CSV files into the graph. Defaults to the catalogue's actor CSV."""
    catalogue = Catalogue(spark, root)
    return graph_load.load_csv(catalogue.graph, *(deliveries or [catalogue.csv_path]))


def sync_graph(spark: SparkSession, root: str, database: str) -> dict:
    """Sync the graph with the warehouse's cast data, deleting stale edges and nodes."""
    catalogue = _open_published_catalogue(spark, root, database)
    changes = graph_load.sync_graph(catalogue.graph, catalogue.warehouse.read())
    return dict(changes.groupBy("action").count().collect())


def repair_graph(spark: SparkSession, root: str, merge_spellings: bool) -> None:
    """Deduplicate the graph's nodes and edges and restore missing nodes."""
    graph = Catalogue(spark, root).graph
    graph_upkeep.repair_graph(graph)
    if merge_spellings:
        graph_upkeep.merge_spellings(graph)


def export_graph(spark: SparkSession, root: str, output: str) -> None:
    """Write the graph as node and edge files for a graph database's bulk importer."""
    graph = Catalogue(spark, root).graph
    write_import_files(
        graph.movies.read(), graph.actors.read(), graph.edges.read(), output
    )


def neighbourhood(
    spark: SparkSession, root: str, actor: str | None, hops: int, output: str
) -> dict:
    """Write the edges in an actor's k-hop neighbourhood to CSV."""
    return {
        "rows": write_csv(
            edges_around(Catalogue(spark, root).graph.edges.read(), actor, hops), output
        )
    }


def withdraw(spark: SparkSession, root: str, source: str, database: str) -> dict:
    """Permanently delete the movies listed by `id` in a Parquet table from the store, warehouse and graph."""
    deleted = withdrawal.withdraw(
        _open_published_catalogue(spark, root, database), spark.read.parquet(source)
    )
    return dict(deleted.groupBy("table_name").sum("removed").collect())


def list_unused(spark: SparkSession, root: str, database: str) -> list[str]:
    """List directories referenced only by old versions, snapshots and generations. Nothing is deleted."""
    return _open_published_catalogue(spark, root, database).unused_folders()


def compact_store(spark: SparkSession, root: str) -> dict:
    """Deduplicate the store by id, keeping the first document and archiving the rest."""
    archive_table = VersionedTable(
        spark, f"{root}/removed", store_upkeep.REMOVED_DOCUMENT
    )
    return {
        "removed": store_upkeep.compact_store(
            Catalogue(spark, root).store, archive_table
        )
    }


def backfill_credits(spark: SparkSession, root: str, landing: str) -> dict:
    """Backfill missing cast and crew in the store from late-arriving credits."""
    responses = read_table(spark, landing, "credit_responses", TRIMMED_RESPONSE)
    return {
        "changed": store_upkeep.backfill_credits(
            Catalogue(spark, root).store, responses
        ).count()
    }


def refresh_metrics(
    spark: SparkSession, root: str, landing: str, database: str
) -> dict:
    """Merge the latest popularity and vote metrics from the feeds into the warehouse."""
    catalogue = _open_published_catalogue(spark, root, database)
    pages = read_table(spark, landing, "feed_pages")
    warehouse = catalogue.warehouse
    withdrawn_ids = catalogue.store.withdrawn.read()
    actions = metrics_refresh.refresh_metrics(
        warehouse.read(), pages, warehouse, withdrawn_ids
    )
    return dict(actions.groupBy("action").count().collect())


def train(
    spark: SparkSession, root: str, model: str, model_path: str, database: str
) -> None:
    """Train a genre or rating model on the warehouse movies and save it."""
    movies = _open_published_catalogue(spark, root, database).warehouse.read()
    if model == "genres":
        training_set = build_genre_dataset(movies).filter("training")
        train_genre_model(training_set, rank_genres_by_frequency(training_set)).save(
            model_path
        )
    else:
        training_set = build_rating_dataset(movies).filter("training")
        RatingModel.train(extract_movie_features(movies), training_set).save(model_path)


def predict(
    spark: SparkSession,
    root: str,
    model: str,
    model_path: str,
    output: str,
    database: str,
) -> None:
    """Apply a saved model to warehouse movies that have no genre or too few votes."""
    movies = _open_published_catalogue(spark, root, database).warehouse.read()
    if model == "genres":
        unlabelled = build_genre_dataset(movies).filter("size(genres) = 0")
        predictions = predict_top_genre(
            PipelineModel.load(model_path), unlabelled
        ).select("id", "genre_id")
    else:
        unlabelled = (
            build_rating_dataset(movies).filter("actual_rating IS NULL").select("id")
        )
        predictions = RatingModel.load(spark, model_path).predict(
            extract_movie_features(movies), unlabelled
        )
    predictions.write.parquet(output)


def stream(
    spark: SparkSession,
    job: str,
    root: str,
    source: str,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    """Run a streaming job on files arriving in a directory, resuming from its checkpoint on restart."""
    catalogue = Catalogue(spark, root)
    job_dir = f"{root}/streams/{job}"

    def read_stream(table_name: str, schema: StructType | None = None) -> DataFrame:
        return stream_table(spark, source, table_name, files_per_batch, schema)

    def read_cast_stream() -> DataFrame:
        is_table = files.exists(spark, locate_table(spark, source, "cast_rows")[0])
        return (
            read_stream("cast_rows")
            if is_table
            else stream_actor_csv(spark, source, files_per_batch)
        )

    launchers = {
        "new-movies": lambda: NewMoviesJob(
            spark, job_dir, catalogue.store.known_ids()
        ).start(read_stream("feed_pages"), interval),
        "latest-credits": lambda: LatestCreditsJob(spark, job_dir).start(
            read_stream("credit_responses", TRIMMED_RESPONSE), interval
        ),
        "credit-matches": lambda: CreditMatchJob(spark, job_dir).start(
            read_stream("feed_pages"), read_stream("credit_responses"), interval
        ),
        "fetch-health": lambda: FetchHealthJob(spark, job_dir).start(
            read_stream("feed_pages"), interval
        ),
        "top-movies": lambda: DailyTopMoviesJob(spark, job_dir).start(
            read_stream("feed_pages"), interval
        ),
        "export": lambda: start_export_ingest(
            stream_export(spark, source, files_per_batch),
            Lake(spark, job_dir),
            interval,
        ),
        "graph": lambda: GraphMergeJob(catalogue.graph).start(
            read_cast_stream(), interval
        ),
    }
    launchers[job]().awaitTermination()


def query(spark: SparkSession, name: str, tables: str, save_to: str | None) -> None:
    """Run a query on a directory of tables, and write the result as Parquet or show its first rows."""
    result = QUERIES[name](spark, tables)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)


def _open_published_catalogue(
    spark: SparkSession, root: str, database: str
) -> Catalogue:
    catalogue = Catalogue(spark, root, database)
    catalogue.warehouse.restore()
    return catalogue
