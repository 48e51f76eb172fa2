"""Alternative graph models: a crew graph, and an acting graph keyed by person and movie ids."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, isnotnull, isnull, lit

from reelmill.functions.nested import zip_fields
from reelmill.operators.credits import cast_names, get_latest_responses
from reelmill.operators.dedup import first_per_key
from reelmill.operators.joins import salted_join
from reelmill.parallel import run_concurrently
from reelmill.schemas import BOOLEAN, INT, LONG, TEXT, build_struct
from reelmill.sources.scratch import MaterializedStep
from reelmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def build_crew_edges(movies: DataFrame) -> DataFrame:
    """Return one row per person, job and title, with the lowest movie id and whether the person also acted in it."""
    members = movies.select("id", "title", inline("crew_list")).withColumnRenamed(
        "original_name", "person"
    )
    members = members.dropna(subset=["person", "job", "title"])
    crew = members.groupBy("person", "job", "title").agg(F.min("id").alias("movie_id"))
    cast = (
        cast_names(movies, "title")
        .select(col("actor").alias("person"), "title")
        .distinct()
    )
    flagged = salted_join(
        crew,
        cast.withColumn("also_acted", lit(True)),
        ["person", "title"],
        "left",
        skew_from=members,
    )
    return flagged.fillna({"also_acted": False})


class CrewGraph:
    """Person nodes and (person, job, title) edges stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        edge_schema = build_struct(
            person=TEXT, job=TEXT, title=TEXT, movie_id=LONG, also_acted=BOOLEAN
        )
        self.people = VersionedTable(
            spark, f"{path}/person_nodes", build_struct(name=TEXT)
        )
        self.edges = VersionedTable(spark, f"{path}/worked_on", edge_schema)

    def rebuild(self, movies: DataFrame) -> None:
        self.edges.replace(build_crew_edges(movies))
        self.people.replace(
            self.edges.read().select(col("person").alias("name")).distinct()
        )


class IdGraph:
    """The acting graph stored under `path`, keyed by ids to distinguish remakes and people who share a name."""

    def __init__(self, spark: SparkSession, path: str):
        edge_schema = build_struct(
            person_id=LONG, movie_id=LONG, roles=LONG, billing=INT
        )
        self.spark = spark
        self.people = VersionedTable(
            spark, f"{path}/people", build_struct(person_id=LONG, actor=TEXT)
        )
        self.movies = VersionedTable(
            spark, f"{path}/movies", build_struct(movie_id=LONG)
        )
        self.edges = VersionedTable(spark, f"{path}/acted_in", edge_schema)

    def rebuild(self, responses: DataFrame) -> int:
        """Rebuild the graph from each movie's latest response and return how many cast members had no person id.

        Each person gets the most frequent spelling of their name in the credits.
        """
        cast = zip_fields("cast_list", ["person_id", "original_name", "billing"]).alias(
            "cast_list"
        )
        members = MaterializedStep(
            get_latest_responses(responses, cast).select(
                "movie_id", inline("cast_list")
            ),
            without_id=count_if(isnull("person_id")),
        )
        members_with_id = members.rows.filter(isnotnull("person_id"))
        name_counts = members_with_id.groupBy(
            "person_id", col("original_name").alias("actor")
        ).count()
        people = first_per_key(
            name_counts, ["person_id"], [isnull("actor"), -col("count"), "actor"]
        )
        run_concurrently(
            self.spark,
            lambda: self.people.replace(people),
            lambda: self.movies.replace(members_with_id.select("movie_id").distinct()),
        )
        grouped_roles = members_with_id.groupBy("person_id", "movie_id")
        self.edges.replace(
            grouped_roles.agg(
                count("*").alias("roles"), F.min("billing").alias("billing")
            )
        )
        members.discard()
        log.info(
            "%(without_id)d of %(rows)d cast members have no person id",
            members.measures,
        )
        return members.measures["without_id"]

    def named_edges(self) -> DataFrame:
        edges_with_names = salted_join(
            self.edges.read(), self.people.read(), ["person_id"]
        )
        return edges_with_names.select(
            "person_id", "movie_id", "actor", "roles", "billing"
        )
