"""Readers for the raw tables: one Parquet file or directory per table, named ``<table>.parquet``."""

import re
from collections.abc import Sequence
from contextlib import suppress
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructField, StructType

from crewledger.session import apply_default_conf
from crewledger.sources.files import Folder
from crewledger.sources.footers import (
    SchemaGroup,
    group_files_by_schema,
    with_schema_validation,
    list_files,
    missing_fields,
)
from crewledger.sources.inbox import Inbox
from crewledger.sources.schemas import SCHEMAS
from crewledger.sources.widening import widen_schema, widened

SUFFIX = ".parquet"
MAX_BYTES_PER_TRIGGER = 64 * 1024**3


class MissingColumnsError(ValueError):
    """A raw table file is missing required columns."""


class ColumnTypeError(ValueError):
    """A column in a raw table file has a type that is incompatible with the declared type."""


class Sources:
    """Reader for the raw tables in a source directory."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = apply_default_conf(spark)
        self._folder = Folder(spark, source_dir)

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns, widening their types as its files require.

        Raises an error naming the file if a column is missing or its type is incompatible with the declared type.
        """
        return self._scan(
            table, _resolve_read_schema(declared_schema(table), self._kinds(table))
        )

    def read_intact_columns(self, table: str) -> DataFrame:
        """Read only the declared columns that pass the schema validation in ``read``."""
        schema_groups = self._kinds(table)
        valid_fields = []
        for field in declared_schema(table):
            with suppress(MissingColumnsError, ColumnTypeError):
                valid_fields += _resolve_read_schema(StructType([field]), schema_groups)
        return self._scan(table, StructType(valid_fields))

    def read_as_found(self, table: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table using the merged schema of all its files, widening each column to a common type.

        If ``columns`` is given, only those columns are read, and every file must contain them.
        """
        schema_groups = self._kinds(table)
        _validate_required_fields(
            StructType([StructField(name, NullType()) for name in columns]),
            schema_groups,
        )
        schema = reduce(
            widened, (group.schema for group in schema_groups), StructType()
        )
        return self._scan(table, schema).select(*columns or "*")

    def inbox(self, table: str) -> Inbox:
        """Snapshot a table's files and rows. Files are listed first, so none is marked as loaded without being read."""
        return Inbox(
            list_files(self.spark, self._existing_path(table)), self.read(table)
        )

    def stream(
        self, table: str, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Stream a table's files as they arrive, using the schema that ``read`` resolves at startup.

        A file with a missing column fails the stream. So does one with a wider type, but it is picked up on restart.
        """
        reader = self.spark.readStream.schema(self.read(table).schema)
        # A plain path must be a directory; a glob may match a directory or a single file.
        path = self._folder.join("{" + table + SUFFIX + "}")
        stream_df = reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
            path
        )
        return (
            stream_df
            if self._folder.is_file(table + SUFFIX)
            else with_schema_validation(stream_df)
        )

    def matching(
        self, pattern: str, exclude: str | None = None
    ) -> dict[str, DataFrame]:
        """Read the tables named ``LIKE pattern`` and not ``LIKE exclude``, ignoring case, keyed by lowercase name."""
        tables = [
            name.removesuffix(SUFFIX)
            for name in self._folder.names()
            if name.endswith(SUFFIX)
        ]
        return {
            table.lower(): self.read_as_found(table)
            for table in tables
            if _matches_like_pattern(table, pattern)
            and not (exclude and _matches_like_pattern(table, exclude))
        }

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._folder.join(table + SUFFIX))

    def _existing_path(self, table: str) -> str:
        if not self._folder.has(table + SUFFIX):
            raise FileNotFoundError(self._folder.join(table + SUFFIX))
        return self._folder.join(table + SUFFIX)

    def _kinds(self, table: str) -> list[SchemaGroup]:
        name = table + SUFFIX
        path = self._existing_path(table)
        listing = None if self._folder.is_file(name) else self._listing(table)
        return _get_cached_schema_groups(
            self.spark, path, listing, self._folder.modified_at(name)
        )

    def _listing(self, table: str) -> tuple[int, int]:
        """Return a hash of a table's file paths and the total file size. The paths themselves stay in the JVM."""
        scan = self._scan(table, StructType())._jdf
        java_util = self.spark._jvm.java.util
        size = scan.queryExecution().analyzed().stats().sizeInBytes()
        return java_util.Arrays.deepHashCode(
            java_util.ArrayList([scan.inputFiles()]).toArray()
        ), int(str(size))


def _validate_required_fields(
    schema: StructType, schema_groups: list[SchemaGroup]
) -> None:
    missing_by_group = (
        (group, missing_fields(schema, group.schema, group.in_folders))
        for group in schema_groups
    )
    if errors := [
        f"{group} lacks {', '.join(sorted(missing))}"
        for group, missing in missing_by_group
        if missing
    ]:
        raise MissingColumnsError("; ".join(errors))


def _resolve_read_schema(
    schema: StructType, schema_groups: list[SchemaGroup]
) -> StructType:
    """Check for missing fields and widen ``schema`` so that it can read the files of every schema group."""
    _validate_required_fields(schema, schema_groups)
    for group in schema_groups:
        try:
            schema = widen_schema(schema, group.schema)
        except ValueError as error:
            raise ColumnTypeError(f"{error}, as in {group}") from None
    return schema


@lru_cache
def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


@lru_cache(maxsize=256)
def _get_cached_schema_groups(
    spark: SparkSession, path: str, listing: tuple[int, int] | None, modified_at: int
) -> list[SchemaGroup]:
    """Return the schema groups at ``path``, cached until its ``listing`` or ``modified_at`` changes.

    A directory's mtime alone is not enough: overwriting a file does not update it, and object stores do not have one.
    """
    return (
        [SchemaGroup(spark.read.parquet(path).schema, [], 1, path)]
        if listing is None
        else group_files_by_schema(spark, path)
    )


def _matches_like_pattern(name: str, pattern: str) -> bool:
    regex = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
