"""Streaming interval join of listings to the credits responses that follow them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.dates import epoch_micros
from reelmill.functions.nested import size_or_zero
from reelmill.operators.credits import answered
from reelmill.operators.dedup import first_per_key, nulls_last
from reelmill.operators.joins import salted_join
from reelmill.operators.listings import listings
from reelmill.schemas import INT, LONG, build_struct
from reelmill.sources.scratch import MaterializedStep
from reelmill.sources.sliced import PartitionedTable
from reelmill.streaming.job import StreamJob, UpsertTable

# Listing events set page_fetch_id; response events set credit_fetch_id and cast_size.
EVENT_SCHEMA = build_struct(
    feed_id=LONG,
    id=LONG,
    micros=LONG,
    page_fetch_id=LONG,
    credit_fetch_id=LONG,
    cast_size=INT,
)
MATCH_SCHEMA = build_struct(
    page_fetch_id=LONG, id=LONG, credit_fetch_id=LONG, cast_size=INT
)

MATCH_WINDOW_MICROS = 10 * 60 * 1_000_000

_HOUR_MICROS = 3_600 * 1_000_000
_FEED_MOVIE_KEYS = ["feed_id", "id"]


class CreditMatchJob(StreamJob):
    """Matches each listing to the first credits request for that feed and movie in the next ten minutes, if any.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the latest listings.
    Instead, both streams are appended to an event table partitioned by hour, and each batch reads only the
    partitions within one match window of its events.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.events = PartitionedTable(
            spark, f"{path}/events", EVENT_SCHEMA, expr(f"micros div {_HOUR_MICROS}")
        )
        self.matches = UpsertTable(
            spark, f"{path}/matches", MATCH_SCHEMA, _get_earliest_matches
        )

    def start(
        self, pages: DataFrame, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        micros = epoch_micros(col("fetched_at")).alias("micros")
        listing_events = listings(pages).select(
            "feed_id", "id", micros, col("fetch_id").alias("page_fetch_id")
        )
        response_events = answered(responses).select(
            "feed_id",
            col("movie_id").alias("id"),
            micros,
            col("fetch_id").alias("credit_fetch_id"),
            size_or_zero("cast_list.person_id").alias("cast_size"),
        )
        return self._start(
            listing_events.unionByName(response_events, allowMissingColumns=True),
            interval,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = MaterializedStep(batch_df.distinct())
        if new_events.count:
            window_bounds = explode(
                array(
                    col("micros") - MATCH_WINDOW_MICROS,
                    col("micros") + MATCH_WINDOW_MICROS,
                )
            ).alias("micros")
            candidate_events = self.events.read_slices(
                self.events.slices_of(new_events.rows.select(window_bounds))
            )
            affected_keys = new_events.rows.select(*_FEED_MOVIE_KEYS).distinct()
            existing_events = salted_join(
                candidate_events, affected_keys, _FEED_MOVIE_KEYS, "left_semi"
            )
            # Some of an older listing's responses may be missing here, but the upsert keeps its best match so far.
            self.matches.upsert(
                match_events(existing_events.unionByName(new_events.rows)), batch_id
            )
            self.events.append(new_events.rows, batch_id)
            self.events.fold()
        new_events.discard()

    def read(self) -> DataFrame:
        return self.matches.read()


def match_events(events: DataFrame) -> DataFrame:
    """Match each listing to the response with the lowest fetch ID in its window, without a range join.

    Events are grouped into time buckets the size of the match window. A listing's window covers the rest of its own
    bucket and the next bucket up to the same offset, so two running minimums per bucket resolve every listing.
    Partitioning by feed and bucket also limits skew from popular movies.
    """
    is_listing = isnotnull("page_fetch_id")
    offset = pmod("micros", lit(MATCH_WINDOW_MICROS))
    bucketed_df = events.withColumn(
        "ahead", explode(when(is_listing, lit([0])).otherwise(lit([0, 1])))
    ).withColumns(
        {
            "offset": offset,
            "block": col("micros") - offset - col("ahead") * MATCH_WINDOW_MICROS,
        }
    )
    response = when(~is_listing, struct("credit_fetch_id", "cast_size"))
    bucket_window = Window.partitionBy(*_FEED_MOVIE_KEYS, "block")
    current_bucket_min = F.min(when(col("ahead") == 0, response)).over(
        bucket_window.orderBy(desc("offset"))
    )
    next_bucket_min = F.min(when(col("ahead") == 1, response)).over(
        bucket_window.orderBy("offset")
    )
    matched_df = bucketed_df.withColumn(
        "response", least(current_bucket_min, next_bucket_min)
    )
    return matched_df.filter(is_listing).select("page_fetch_id", "id", "response.*")


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return first_per_key(
        matches, ["page_fetch_id", "id"], nulls_last("credit_fetch_id")
    )
