"""A compact probabilistic index of stored ids that identifies most new movies without scanning the store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    call_function,
    col,
    explode,
    length,
    lit,
    xxhash64,
)

from reelmill.schemas import LONG, build_struct
from reelmill.sources.versioned import VersionedTable

# Extra fingerprint bits beyond those needed to number all ids in the index at insertion time.
SPARE_BITS = 13

# Delta encoding stores only the differences between sorted integers: two to three bytes per id.
_DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


class IdFingerprintIndex:
    """Truncated id hashes stored as a sorted table at `path`, which does not need to fit on one machine.

    There are no false negatives. Fingerprints grow by one bit whenever the index doubles in size, and each
    fingerprint length adds at most 1 in 8,192 to the false positive rate. The overall rate therefore stays
    below 0.5% even as the index grows from one id to a trillion.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, build_struct(fingerprint=LONG), _DELTA_ENCODING
        )

    def add(self, movies: DataFrame) -> None:
        """Add the ids of `movies` incrementally. Previously added ids do not need to be passed again."""
        ids = movies.select("id").dropna()
        total_count = (
            self.table.read().count() + ids.agg(approx_count_distinct("id")).first()[0]
        )
        self.table.append(
            _deduplicate_and_sort(
                ids.select(_fingerprint(lit(total_count.bit_length() + SPARE_BITS)))
            )
        )
        self.table.fold(max_folders=4, merge=_deduplicate_and_sort)

    def screen(self, movies: DataFrame) -> DataFrame:
        """Return each distinct id in `movies` with a `maybe_stored` flag. False means the id is definitely new."""
        fingerprints = self.table.read()
        ids = movies.select("id").dropna().distinct()
        bit_lengths = [
            bits
            for (bits,) in fingerprints.select(length(F.bin("fingerprint")) - 1)
            .distinct()
            .collect()
        ]
        probes = ids.withColumn("bits", explode(lit(bit_lengths).cast("array<int>")))
        matches = (
            probes.select("id", _fingerprint(col("bits")))
            .join(fingerprints, "fingerprint")
            .selectExpr("id", "true")
        )
        flagged_ids = ids.withColumn("maybe_stored", lit(False)).union(matches)
        return flagged_ids.groupBy("id").agg(
            bool_or("maybe_stored").alias("maybe_stored")
        )


def _fingerprint(num_bits: Column) -> Column:
    """Return the low `num_bits` bits of the id's hash, prefixed with a 1 bit that encodes the fingerprint length."""
    sentinel_bit = call_function("shiftleft", lit(1).cast("long"), num_bits)
    return (sentinel_bit + xxhash64("id").bitwiseAND(sentinel_bit - 1)).alias(
        "fingerprint"
    )


def _deduplicate_and_sort(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.distinct().orderBy("fingerprint")
