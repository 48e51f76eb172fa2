"""The JSON Lines export of the document store: one movie per line, with dates in {"$date": ...} wrappers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    map_concat,
    map_filter,
    parse_json,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, VariantType

from reelmill.functions.json_values import (
    to_variant_leaf_schema,
    typed,
    unwrap_date,
    wrap_date,
)
from reelmill.operators.sizing import ensure_parallelism
from reelmill.schemas import (
    DATE_COLUMNS,
    JSON_KEYS,
    JSON_MOVIE,
    MOVIE,
    TEXT,
    build_struct,
)
from reelmill.session import ALLOW_DUPLICATE_JSON_KEYS, with_session_settings
from reelmill.sources.generations import latest_generation_path, next_generation
from reelmill.sources.readiness import require_dataset
from reelmill.sources.scratch import observe_metrics

LOADED, REJECTED = "loaded", "rejected"

# Movie columns set by the catalogue. They override any values under the same keys in the raw listing entry.
OWN_COLUMNS = ("cast_list", "crew_list", *DATE_COLUMNS)


def write_export(documents: DataFrame, path: str) -> int:
    """Replace the export at `path` and return its line count. Unparsed dates are written as their raw strings.

    A document that retains its raw `entry` is written with the original keys and values, merged with OWN_COLUMNS.
    """

    def export_value(name: str) -> Column:
        if name in DATE_COLUMNS:
            return coalesce(wrap_date(col(name)), col(f"{name}_text").cast("variant"))
        return col(name)

    def serialize_columns(names: Iterable[str]) -> Column:
        fields = struct(*(export_value(name).alias(JSON_KEYS[name]) for name in names))
        return to_json(fields, {"ignoreNullFields": "false"})

    def parse_json_map(text: Column) -> Column:
        return parse_json(text).cast("map<string,variant>")

    override_keys = [JSON_KEYS[name] for name in OWN_COLUMNS]
    raw_fields = map_filter(
        parse_json_map(col("entry")), lambda key, _: ~key.isin(override_keys)
    )
    merged_json = to_json(
        map_concat(raw_fields, parse_json_map(serialize_columns(OWN_COLUMNS)))
    )
    line = when(isnull("entry"), serialize_columns(JSON_KEYS)).otherwise(merged_json)
    observed_df, observation = observe_metrics(documents.select(line.alias("line")))
    with next_generation(documents.sparkSession, path) as folder:
        observed_df.write.text(folder.path)
        folder.change_suffixes(".txt", ".json")
    return observation.get["rows"]


def read_own_export(spark: SparkSession, path: str) -> DataFrame:
    """Read movies written by `write_export`. A malformed line indicates corruption, so it fails the job.

    Skipping per-value validation makes this several times faster than `parse_lines`.
    """
    path = latest_generation_path(spark, path)
    require_dataset(spark, path, "the JSON-lines export")
    schema = build_struct(
        JSON_MOVIE, **dict.fromkeys(DATE_COLUMNS, VariantType()), misfit=TEXT
    )
    lines = spark.read.json(path, schema, columnNameOfCorruptRecord="misfit")
    # A type mismatch in a raw entry becomes null, and its line is still valid JSON. Malformed lines fail in parse_json.
    movies = (
        lines.filter(isnull("misfit") | parse_json("misfit").isNotNull())
        .drop("misfit")
        .toDF(*MOVIE.names)
    )
    return movies.withColumns({name: unwrap_date(col(name)) for name in DATE_COLUMNS})


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read any JSON Lines file or folder at `path` as raw (source_file, body) rows."""
    path = latest_generation_path(spark, path)
    require_dataset(spark, path, "the JSON-lines export")
    return _to_export_lines(spark.read.text(path, lineSep="\n"))


def stream_export(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in `folder`, with the same output columns as `read_export`."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _to_export_lines(
        spark.readStream.options(**rate_limit).text(folder, lineSep="\n")
    )


def _to_export_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_name").alias("source_file"), col("value").alias("body")
    )


def with_parsed_documents(lines: DataFrame, schema: DataType) -> DataFrame:
    """Add a `document` column: `body` parsed with `schema` if it is exactly one JSON object, otherwise null.

    Duplicate keys keep their last value. Spark supports that only through a session setting, so the result may belong
    to a cloned session and should be the left side of any join or union.
    """
    lines = with_session_settings(ensure_parallelism(lines), ALLOW_DUPLICATE_JSON_KEYS)
    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an array with its
    # hash as a sentinel. The sentinel is the second element only if the body has no trailing content.
    sentinel = xxhash64("body")
    wrapped = try_parse_json(
        concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_object = col("body").rlike(r"\A\s*\{") & (
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    )
    document = when(
        is_single_object, try_variant_get("_sealed", "$[0]", schema.simpleString())
    )
    return (
        lines.withColumn("_sealed", wrapped)
        .withColumn("document", document)
        .drop("_sealed")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `body` with the 18 movie columns, a `status` and, for rejected lines, the `rejected_text`."""
    document = col("document")
    return with_parsed_documents(lines, to_variant_leaf_schema(JSON_MOVIE)).select(
        *(name for name in lines.columns if name != "body"),
        *(
            typed(document[JSON_KEYS[field.name]], field.dataType).alias(field.name)
            for field in MOVIE
        ),
        when(document.isNull(), col("body")).alias("rejected_text"),
        when(document.isNull(), REJECTED).otherwise(LOADED).alias("status"),
    )
