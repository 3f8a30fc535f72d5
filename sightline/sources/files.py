"""Utilities for marker files and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Mapping
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, replace, url_decode, xxhash64


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/sightline-{uuid.uuid4().hex}"
        self._file_system, self._own_folder = _locate(spark, self.path)
        self._file_system.mkdirs(self._own_folder)
        self._file_system.deleteOnExit(self._own_folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Mapping[str, str | None]) -> None:
    """Raise ``FileNotFoundError`` listing every input whose path is unset or doesn't exist."""
    if missing_inputs := [
        name for name, path in paths.items() if not (path and exists(spark, path))
    ]:
        details = ", ".join(
            f"{name} ({paths[name] or 'no path given'})" for name in missing_inputs
        )
        raise FileNotFoundError(f"These inputs are absent: {details}")


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file Spark listed for ``df``. The file list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    file_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths = spark._jsparkSession.createDataset(
        file_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths.toDF(), spark).select(
        unquote_uri(col("value")).alias("path")
    )


def unquote_uri(uri: Column) -> Column:
    """Percent-decode a file URI without converting plus signs to spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at ``path``. Return None if it is missing or malformed, e.g. after a partial write."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_table(df: DataFrame, folder: str, name: str, **options: Any) -> DataFrame:
    """Write Parquet to ``folder/name``, overwriting any existing table, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of the data files under ``paths`` without reading their content."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
