"""Read input tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name so that they can be passed as keyword arguments."""
    return {name: read_table(spark, data_dir, name) for name in names}
