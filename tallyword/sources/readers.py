"""Parquet readers that validate the input schema once, so downstream steps can rely on it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyword.errors import InputError
from tallyword.functions.dates import parse_posting_time, to_utc_timestamp_ntz
from tallyword.sources import files, schemas

# Source types accepted for each target type.
_ACCEPTED_TYPES = {
    "string": (StringType, BinaryType, IntegralType),
    "bigint": (IntegralType,),
    "double": (NumericType,),
    "timestamp_ntz": (TimestampNTZType, TimestampType, DateType, StringType),
}


def conform_to_schema(
    df: DataFrame, schema: schemas.Schema, source: str = "The table"
) -> DataFrame:
    """Select and cast the schema's columns, converting timestamps and date strings to UTC."""
    source_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema if name not in source_types]
    if missing_columns:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing_columns)}.")
    for name, dtype in schema.items():
        if not isinstance(source_types[name], _ACCEPTED_TYPES[dtype]):
            actual_type = source_types[name].simpleString()
            raise InputError(
                f"{source} has column {name} of type {actual_type}; expected {dtype}."
            )
    return df.select(
        *(
            _cast_column(F.col(name), source_types[name], dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def _cast_column(column: Column, source_type: DataType, target_type: str) -> Column:
    if target_type == "timestamp_ntz" and isinstance(source_type, StringType):
        return parse_posting_time(column)
    if isinstance(source_type, TimestampType):
        return to_utc_timestamp_ntz(column)
    return (
        column
        if source_type.simpleString() == target_type
        else column.cast(target_type)
    )


@contextmanager
def _translate_missing_file_errors(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"No Parquet files found at {path}.") from error
        raise


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob with its stored schema."""
    with _translate_missing_file_errors(path):
        return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet file, directory or glob and conform it to the schema."""
    return conform_to_schema(read_parquet(spark, path), schema, path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at a path as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with _translate_missing_file_errors(path):
        return reader.parquet(path)
