"""Per-file schemas read from Parquet footers.

Spark's reader exposes only the merged schema, fails on conflicting types, and fills columns missing from a file
with nulls. A small Java UDF therefore reads each footer on the executors. It uses the same file systems and credentials
as the scan, so it works with any storage that Spark can read.
"""

import io
import json
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, regexp_extract_all
from pyspark.sql.types import ArrayType, StructType

from crewledger.sources.files import Folder
from crewledger.sources.scratch import new_scratch_path

PARTITION_DIR_PATTERN = r"([^/=]+)=[^/]*/"
JAVA_SOURCE = Path(__file__).with_name("FileSchema.java")
_COMPILE_LOCK = Lock()

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SchemaGroup(NamedTuple):
    """Files that share a schema and partition columns (``in_folders``), with their count and first path."""

    schema: StructType
    in_folders: list[str]
    files: int
    first: str

    def __str__(self) -> str:
        return (
            self.first
            if self.files == 1
            else f"{self.first} (the first of {self.files} such files)"
        )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path``, ``file_size`` and ``file_modification_time`` of a table's current files."""
    return spark.read.format("binaryFile").load(path).select(*file_metadata())


def file_metadata() -> list[Column]:
    return [
        col(f"_metadata.{name}")
        for name in ("file_path", "file_size", "file_modification_time")
    ]


def group_files_by_schema(spark: SparkSession, path: str) -> list[SchemaGroup]:
    """Group a table's files by schema and partition columns, sorted by each group's first path."""
    partition_cols = regexp_extract_all(lower("file_path"), lit(PARTITION_DIR_PATTERN))
    groups_df = (
        list_files(spark, path)
        .groupBy(_file_schema_column(spark), partition_cols)
        .agg(count("*"), F.min("file_path"))
    )
    groups = (
        SchemaGroup(StructType.fromJson(json.loads(schema)), *rest)
        for schema, *rest in groups_df.collect()
    )
    return sorted(groups, key=lambda group: group.first)


def missing_fields(
    expected_schema: StructType, file_schema: StructType, partition_cols: list[str]
) -> set[str]:
    """Return the expected fields missing from a file, including fields nested in arrays."""
    return _field_paths(expected_schema).difference(
        _field_paths(file_schema), partition_cols
    )


def with_schema_validation(stream: DataFrame) -> DataFrame:
    """Add a check to a Parquet file stream that fails the micro-batch if a file is missing a column."""
    expected_schema = stream.schema

    def validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            file_schema = StructType.fromJson(json.loads(file["file_schema"]))
            path = file["file_path"]
            if missing := missing_fields(
                expected_schema,
                file_schema,
                re.findall(PARTITION_DIR_PATTERN, path.lower()),
            ):
                raise ValueError(f"{path} lacks {', '.join(sorted(missing))}")
        yield from ()

    files = stream.filter("_metadata.row_index = 0").select("_metadata.file_path")
    return stream.union(
        files.select("*", _file_schema_column(stream.sparkSession)).mapInArrow(
            validate_files, expected_schema
        )
    )


def _file_schema_column(spark: SparkSession) -> Column:
    with _COMPILE_LOCK:
        constructor = _compile_and_distribute_udf(spark.sparkContext)
    arguments = spark._jvm.java.util.ArrayList(
        [spark._jsparkSession.sessionState().newHadoopConf()]
    ).toArray()
    return Column(constructor.newInstance(arguments).of(col("file_path")._jc)).alias(
        "file_schema"
    )


@cache
def _compile_and_distribute_udf(context: SparkContext) -> Any:
    """Compile the Java UDF, distribute its JAR to executors via the shared directory, and return its constructor."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    jar = io.BytesIO()
    compiler.cook(JAVA_SOURCE.read_text(encoding="utf-8"))
    ((class_name, bytecode),) = compiler.getBytecodes().items()
    with zipfile.ZipFile(jar, "w") as archive:
        archive.writestr(class_name.replace(".", "/") + ".class", bytecode)
    spark = SparkSession.active()
    jar_dir = Folder(spark, new_scratch_path(spark, "java"))
    jar_dir.create(f"{class_name}.jar", jar.getvalue())
    context._jsc.addJar(jar_dir.uri(f"{class_name}.jar"))
    return compiler.getClassLoader().loadClass(class_name).getConstructors()[0]


def _field_paths(schema: StructType, prefix: str = "") -> set[str]:
    paths: set[str] = set()
    for field in schema:
        path = prefix + field.name.lower()
        data_type = field.dataType
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        paths |= {path} | (
            _field_paths(data_type, path + ".")
            if isinstance(data_type, StructType)
            else set()
        )
    return paths
