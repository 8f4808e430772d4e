"""Staged matches partitioned by edition year, so that years can be backfilled independently."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.models.staging import stage_matches
from touchline.schemas import SCHEMAS
from touchline.sources import files


class MatchesByYear:
    """A table of `stage_matches(..., with_year=True)`. Each row records the load that wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, staged: DataFrame, load_no: int = 1) -> None:
        """Write all year partitions to a new directory."""
        _prepare_for_write(staged, load_no).write.partitionBy("year").parquet(self.path)

    def backfill(self, staged: DataFrame, from_year: int, load_no: int) -> None:
        """Overwrite the partitions from `from_year` onwards, leaving all others untouched."""
        df = _prepare_for_write(staged.filter(F.col("year") >= from_year), load_no)
        observation = Observation()
        (
            df.observe(observation, F.collect_set("year").alias("years"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(self.path)
        )
        # Dynamic overwrite skips years that no longer have any matches, so clear them explicitly.
        for year in self._stored_years() - set(observation.get["years"]):
            if year >= from_year:
                empty_df = df.drop("year").filter("false")
                empty_df.write.mode("overwrite").parquet(f"{self.path}/year={year}")

    def read(self) -> DataFrame:
        """Read the table. Filters on `year` use partition pruning."""
        empty_inputs = [
            self.spark.createDataFrame([], SCHEMAS[name])
            for name in ("matches", "tournaments")
        ]
        schema = _prepare_for_write(
            stage_matches(*empty_inputs, with_year=True), 0
        ).schema
        return self.spark.read.schema(schema).parquet(self.path)

    def summary(self) -> DataFrame:
        """Return each year's match, edition and goal counts, and the load that wrote it."""
        goals = F.zeroifnull("home_team_score") + F.zeroifnull("away_team_score")
        return (
            self.read()
            .groupBy("year")
            .agg(
                F.count("*").alias("matches"),
                F.count_distinct("tournament_id").alias("editions"),
                F.sum(goals).alias("goals"),
                F.max("load_no").alias("load_no"),
            )
        )

    def _stored_years(self) -> set[int]:
        years = [
            name.removeprefix("year=")
            for name in files.list_names(self.spark, self.path)
        ]
        return {int(year) for year in years if year.lstrip("-").isdigit()}


def _prepare_for_write(staged: DataFrame, load_no: int) -> DataFrame:
    # Rebalancing splits a large year across tasks and writes a small year as a single file.
    return staged.withColumn("load_no", F.lit(load_no).cast("long")).hint(
        "rebalance", "year"
    )
