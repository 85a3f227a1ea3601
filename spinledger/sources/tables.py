"""Read the Parquet tables of a data folder and write job output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spinledger.schemas import ARTIST_FIELDS, TABLE_SCHEMAS, build_archive_schema
from spinledger.workspace import list_child_names, generate_folder_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_history")


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the listing response log and the track response log."""
    return read_table(spark, data_dir, "listing_responses"), read_table(
        spark, data_dir, "track_responses"
    )


def read_stored_logs(spark: SparkSession, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the response logs of a possibly interrupted run, returning an empty DataFrame for a missing log."""
    existing_names = list_child_names(spark, run_dir)
    if not existing_names:
        raise FileNotFoundError(run_dir)

    def read_or_empty(name: str) -> DataFrame:
        empty_df = create_empty_df(spark, TABLE_SCHEMAS[name])
        return (
            read_table(spark, run_dir, name).select(*empty_df.columns)
            if f"{name}.parquet" in existing_names
            else empty_df
        )

    return read_or_empty("listing_responses"), read_or_empty("track_responses")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).limit(0)


def read_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    album: Sequence[str] = (),
    track: Sequence[str] = (),
    artist: Sequence[str] = ARTIST_FIELDS,
) -> DataFrame:
    """Read the archived documents, pruning the schema to the given album, track and artist fields."""
    return spark.read.schema(build_archive_schema(album, track, artist)).parquet(
        f"{data_dir}/market_documents.parquet"
    )


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return `output` if given, otherwise a new folder path in the shared workspace."""
    return output or generate_folder_path(spark, purpose)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails instead of overwriting if the path exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def partition_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer with dynamic partition overwrite, which replaces only the partitions present in `df`."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
