"""Transform raw credits responses into the cast and crew stored in the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from reelmill.functions.nested import empty_to_null, select_fields
from reelmill.operators.dedup import last_per_key
from reelmill.operators.joins import salted_join
from reelmill.schemas import CAST_MEMBER, CREW_MEMBER
from reelmill.sources.scratch import MaterializedStep

CREDIT_LISTS = {"cast_list": CAST_MEMBER, "crew_list": CREW_MEMBER}


def is_error() -> Column:
    """Return true for error responses, which have a null `id`."""
    return col("id").isNull()


def answered(responses: DataFrame) -> DataFrame:
    return responses.filter(~is_error())


def trim_credits(responses: DataFrame) -> DataFrame:
    """Prune the cast and crew lists to the fields in their schemas. Empty lists become null."""
    return responses.withColumns(
        {
            name: select_fields(empty_to_null(col(name)), schema.names)
            for name, schema in CREDIT_LISTS.items()
        }
    )


def get_latest_responses(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` from each movie's latest successful response. They are computed before the shuffle."""
    return last_per_key(
        answered(responses).select("movie_id", "fetch_id", *columns),
        ["movie_id"],
        ["fetch_id"],
    )


def newest_credits(responses: DataFrame) -> DataFrame:
    """Return one row per movie with its `id` and latest trimmed `cast_list` and `crew_list`."""
    latest = get_latest_responses(trim_credits(responses), *CREDIT_LISTS)
    return latest.select(col("movie_id").alias("id"), *CREDIT_LISTS)


def attach_credits(
    movies: DataFrame,
    responses: DataFrame,
    ids: DataFrame | None = None,
    repeats: bool = True,
) -> DataFrame:
    """Join each movie to its latest trimmed credits. The lists are null if no credits have been ingested.

    The latest responses are selected using only scalar columns. Their lists are then read in a second scan, which
    skips all files older than the earliest selected response.

    `ids` is an optional DataFrame with the same `id` values as `movies` that is cheaper to read. Set `repeats` to
    False when ids are unique to skip hot key detection.
    """
    ids = (movies if ids is None else ids).select("id")
    latest_fetches = (
        answered(responses).groupBy("movie_id").agg(F.max("fetch_id").alias("fetch_id"))
    )
    selected = MaterializedStep(
        latest_fetches.join(ids.toDF("movie_id").distinct(), "movie_id", "left_semi"),
        oldest=F.min("fetch_id"),
    )
    recent = trim_credits(
        responses.filter(col("fetch_id") >= lit(selected.measures["oldest"]))
    )
    credits = newest_credits(
        recent.join(selected.rows, ["movie_id", "fetch_id"], "left_semi")
    )
    return salted_join(
        movies, credits, ["id"], "left", skew_from=ids if repeats else ids.limit(0)
    )


def flatten_credits(responses: DataFrame) -> DataFrame:
    """Explode each movie's latest credits into one row per member. `detail` is the department for cast, the job for crew."""

    def build_members(kind: str, detail_field: str) -> Column:
        def to_member_struct(credit: Column, index: Column) -> Column:
            member = struct(
                lit(kind).alias("kind"),
                (index + 1).alias("slot"),
                credit["original_name"].alias("original_name"),
                credit[detail_field].alias("detail"),
            )
            return when(credit.isNotNull(), member)

        return coalesce(
            array_compact(transform(f"{kind}_list", to_member_struct)), array()
        )

    all_members = concat(
        build_members("cast", "known_for_department"), build_members("crew", "job")
    )
    return newest_credits(responses).select(
        col("id").alias("movie_id"), inline(all_members)
    )


def cast_names(movies: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per cast element, with `columns` and the element's nullable name as `actor`."""
    # Exploding the names rather than the structs lets the scan prune the other nested fields.
    return movies.select(*columns, explode("cast_list.original_name").alias("actor"))
