"""Table readers and writers. Every read uses an explicit schema instead of schema inference."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laytime.functions.numbers import derive
from laytime.schema import TABLE_TYPES, to_ddl
from laytime.session import materialize

# Standard CSV that preserves values: doubled quotes, no whitespace trimming, microsecond timestamps.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as fitted statistics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(
    df: DataFrame, path: str, *, partition_by: str | None = None, kind: str = "parquet"
) -> DataFrame:
    """Write or overwrite a table, then read it back so that callers do not recompute it."""
    df.write.save(path, format=kind, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.load(path, format=kind, schema=df.schema).selectExpr(
        *df.columns
    )


def write_with_quarantine(df: DataFrame, path: str, kind: str = "parquet") -> DataFrame:
    """Write records to the ``outcome=accepted`` or ``outcome=quarantined`` partition by ``status``, in one pass."""
    outcome_df = df.selectExpr(
        "*", "IF(status = 'ok', 'accepted', 'quarantined') AS outcome"
    )
    return write_table(outcome_df, path, partition_by="outcome", kind=kind).drop(
        "outcome"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write or overwrite a directory of CSV files. Nulls, NaNs and empty strings become empty fields."""
    nullify_templates = {"double": "nanvl(`{}`, NULL)", "string": "nullif(`{}`, '')"}
    cleaned_df = derive(
        df,
        {
            name: nullify_templates[dtype].format(name)
            for name, dtype in df.dtypes
            if dtype in nullify_templates
        },
    )
    cleaned_df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``, failing on any record that does not match the schema."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    )


def write_report(summary_df: DataFrame, path: str, *sort_columns: str) -> DataFrame:
    """Write a summary as sorted CSV and return it. Spark writes a small summary to a single file."""
    sorted_df = materialize(
        summary_df.orderBy(*(sort_columns or summary_df.columns[:1]))
    )
    write_csv(sorted_df, path)
    return sorted_df
