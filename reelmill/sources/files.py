"""Hadoop FileSystem helpers for what Spark's readers and writers don't cover: listings and small marker files."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten. Reads only metadata."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file. Fails if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    _rename(spark, temp_path, path)


def load_or_compute_json(
    spark: SparkSession, path: str, compute: Callable[[], dict]
) -> dict:
    """Return the JSON cached at `path`, calling `compute` to create it on the first run."""
    if not exists(spark, path):
        create_json(spark, path, compute())
    return read_json(spark, path)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(f"{new_path} was written by another run")
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


class OwnedFolder:
    """A uniquely named folder owned by this run. No other folders are ever deleted or renamed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._parent = parent
        self._name = f"{prefix}-{uuid.uuid4().hex}"

    @property
    def name(self) -> str:
        return self._name

    @property
    def path(self) -> str:
        return f"{self._parent}/{self._name}"

    def change_suffixes(self, old: str, new: str) -> None:
        """Replace the writer-assigned suffix `old` with `new` on the files in this folder."""
        for name in list_names(self._spark, self.path):
            if name.endswith(old):
                _rename(
                    self._spark,
                    f"{self.path}/{name}",
                    f"{self.path}/{name.removesuffix(old)}{new}",
                )

    def publish_as(self, name: str) -> None:
        """Publish the completed folder under its final name with a single rename."""
        _rename(self._spark, self.path, f"{self._parent}/{name}")

    def discard(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)
