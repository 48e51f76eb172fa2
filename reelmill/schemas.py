"""Explicit schemas for all job inputs and outputs, which avoid an extra pass for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
# Timestamps are timezone-naive and interpreted as UTC.
TIMESTAMP = TimestampNTZType()


def build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a StructType from `base`, with `fields` overriding existing field types or adding new fields."""
    types = {field.name: field.dataType for field in base or []} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MOVIE_FIELDS = build_struct(
    id=LONG,
    title=TEXT,
    original_title=TEXT,
    original_language=TEXT,
    media_type=TEXT,
    overview=TEXT,
    genre_ids=ArrayType(LONG),
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=LONG,
    adult=BOOLEAN,
    video=BOOLEAN,
    poster_path=TEXT,
    backdrop_path=TEXT,
)

# Landing tables for API responses.
FETCH = build_struct(
    fetch_id=LONG, fetched_at=TIMESTAMP, landed_at=TIMESTAMP, feed_id=LONG
)
LISTED_MOVIE = build_struct(MOVIE_FIELDS, release_date=TEXT)
FEED_PAGE = build_struct(
    FETCH,
    run_date=DATE,
    page=INT,
    success=BOOLEAN,
    status_message=TEXT,
    results=ArrayType(LISTED_MOVIE),
)
PERSON = build_struct(
    person_id=LONG, name=TEXT, original_name=TEXT, known_for_department=TEXT, gender=INT
)
CREDIT_RESPONSE = build_struct(
    FETCH,
    movie_id=LONG,
    id=LONG,
    cast_list=ArrayType(build_struct(PERSON, role_name=TEXT, billing=INT)),
    crew_list=ArrayType(build_struct(PERSON, department=TEXT, job=TEXT)),
)

# The credit fields retained in the catalogue.
CAST_MEMBER = build_struct(known_for_department=TEXT, original_name=TEXT)
CREW_MEMBER = build_struct(job=TEXT, original_name=TEXT)

# Landing table schemas pruned to the nested fields a harvest needs. Spark cannot prune them automatically while
# still distinguishing null elements from elements with null fields.
FEED_PAGE_IDS = build_struct(FEED_PAGE, results=ArrayType(build_struct(id=LONG)))
TRIMMED_RESPONSE = build_struct(
    CREDIT_RESPONSE, cast_list=ArrayType(CAST_MEMBER), crew_list=ArrayType(CREW_MEMBER)
)

# The raw API response to one page request attempt. If there is no HTTP status, `fault` records why.
RAW_PAGE_RESPONSE = build_struct(
    answer_id=LONG,
    feed_id=LONG,
    run_date=DATE,
    page=INT,
    http_status=INT,
    fault=TEXT,
    body=TEXT,
)

# The 18 movie columns shared by the lake and the warehouse.
MOVIE = build_struct(
    MOVIE_FIELDS,
    cast_list=ArrayType(CAST_MEMBER),
    crew_list=ArrayType(CREW_MEMBER),
    created_at=TIMESTAMP,
    release_date=TIMESTAMP,
)
DATE_COLUMNS = ("created_at", "release_date")
UNTYPED_MOVIE = build_struct(MOVIE, created_at=TEXT, release_date=TEXT)

# The document store keeps dates as strings until they are parsed. `entry` is the full JSON listing entry, if retained.
DOCUMENT = build_struct(
    StructType([StructField("doc_id", LONG), *MOVIE]),
    created_at_text=TEXT,
    release_date_text=TEXT,
    entry=TEXT,
)

# Maps each movie column to its JSON key. CAST is an SQL keyword, so the tables avoid that name.
JSON_KEYS = {name: name for name in MOVIE.names} | {
    "cast_list": "cast",
    "crew_list": "crew",
}
JSON_MOVIE = build_struct(**{JSON_KEYS[field.name]: field.dataType for field in MOVIE})

# The warehouse schema declared by legacy consumers: JSON names in alphabetical order, with all numbers as doubles.
_ALL_DOUBLES = build_struct(
    MOVIE, id=DOUBLE, genre_ids=ArrayType(DOUBLE), vote_count=DOUBLE
)
DECLARED_MOVIE = build_struct(
    **{JSON_KEYS[name]: _ALL_DOUBLES[name].dataType for name in sorted(MOVIE.names)}
)

EXPORT_LINE = build_struct(line_id=LONG, body=TEXT)

ACTOR_ROW = build_struct(
    id=LONG, title=TEXT, media_type=TEXT, original_language=TEXT, actor=TEXT
)
DELIVERED_ROW = build_struct(
    delivery_id=LONG, exported_at=TIMESTAMP, **dict.fromkeys(ACTOR_ROW.names, TEXT)
)

MOVIE_NODE = build_struct(title=TEXT)
ACTOR_NODE = build_struct(name=TEXT)
ACTED_IN = build_struct(actor=TEXT, title=TEXT)

TABLES = {
    "feed_pages": FEED_PAGE,
    "credit_responses": CREDIT_RESPONSE,
    "stored_movies": DOCUMENT,
    "export_lines": EXPORT_LINE,
    "lake_movies": UNTYPED_MOVIE,
    "warehouse_movies": MOVIE,
    "cast_rows": DELIVERED_ROW,
    "movie_nodes": MOVIE_NODE,
    "actor_nodes": ACTOR_NODE,
    "acted_in": ACTED_IN,
    "service_pages": RAW_PAGE_RESPONSE,
}
