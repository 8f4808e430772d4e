"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.text import quote_identifier
from touchline.session import defaults, is_local
from touchline.sources import files
from touchline.sources.scratch import materialize, scratch_path

_JDBC_CONFIG_PREFIX = "spark.touchline.jdbc."
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class Database:
    """Connection settings. `options` holds Spark's JDBC options, such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession, or_embedded: bool = False) -> "Database":
        """The database named by the settings `spark.touchline.jdbc.<option>`, such as `url`.

        With `or_embedded`, a single-machine session that names none gets a new Derby database in
        scratch space, which only this process sees.
        """
        settings = spark.conf.getAll.items()
        options = {
            k.removeprefix(_JDBC_CONFIG_PREFIX): v
            for k, v in settings
            if k.startswith(_JDBC_CONFIG_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        scheme, _, folder = scratch_path(spark, "database").partition(":")
        if not (or_embedded and is_local(spark) and scheme == "file"):
            raise RuntimeError(
                f"set {_JDBC_CONFIG_PREFIX}url to a database that all executors reach"
            )
        files.make_folder(spark, folder)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(f"jdbc:derby:{folder}/data;create=true", options)

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        """Create a schema with this exact name if it does not exist."""
        catalog = f"database_{uuid4().hex[:8]}"
        prefix = f"spark.sql.catalog.{catalog}"
        options = {f"{prefix}.{key}": value for key, value in self.options.items()}
        with defaults(
            spark, {prefix: _JDBC_CATALOG, f"{prefix}.url": self.url, **options}
        ):
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {catalog}.{quote_identifier(schema)}"
            )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's schema and data using parallel connections.

        A task that fails just after committing inserts duplicate rows when it is retried. A row
        count check detects this, and the table is then rewritten.
        """
        df = materialize(df)
        expected_count = df.count()
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        for _ in range(3):
            df.write.jdbc(self.url, table, "overwrite", options)
            count_df = self.query(
                df.sparkSession, f'SELECT COUNT(*) AS "n" FROM {table}'
            )
            if count_df.first().n == expected_count:
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were written to it"
        )

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a whole table, range-partitioned on the integer column `split_by` if given."""
        options = {"fetchsize": "10000", **self.options}
        if split_by:
            bounds_sql = f'SELECT MIN("{split_by}") AS "low", MAX("{split_by}") AS "high" FROM {table}'
            lower_bound, upper_bound = self.query(spark, bounds_sql).first()
            if lower_bound is not None:
                return spark.read.jdbc(
                    self.url,
                    table,
                    split_by,
                    lower_bound,
                    upper_bound,
                    self.connections,
                    properties=options,
                )
        return spark.read.jdbc(self.url, table, properties=options)

    def query(
        self, spark: SparkSession, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Push a query down to the database and read its result."""
        return self.read_table(spark, f"({sql}) answer", split_by)
