"""File readers and writers: text, CSV, JSON Lines, Parquet, plus SQL over a
named view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str, with_file_name: bool = False) -> DataFrame:
    """One row per line in column ``value``; optionally the source file path
    in ``file_name``."""
    df = spark.read.text(path)
    if with_file_name:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Headed CSV. Without a schema every column is text (or inferred when
    ``infer``). With a schema, columns are read as text and cast by header
    name, so a file whose columns come in another order still binds right.
    An empty field, or one that is not of its column's type, is NULL; a
    single space stays a space."""
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=infer)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw = spark.read.csv(path, header=True, inferSchema=False)
    return raw.select(
        *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """JSON Lines under a declared schema. A malformed line becomes a row of
    NULLs rather than failing the job."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV part files, replacing whatever the folder held."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Parquet table, replacing the folder."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Parquet partitioned by ``partition_cols``; only the partitions present
    in ``df`` are replaced, others stay as they were."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def run_sql(spark: SparkSession, df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register ``df`` under ``view_name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(view_name)
    return spark.sql(sql)
