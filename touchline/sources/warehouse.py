"""The bronze, silver and gold layers, as catalog namespaces backed by one target folder."""

import atexit
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.functions.text import quote_identifier, sql_string
from touchline.sources import files
from touchline.sources.commits import CommitFolder
from touchline.sources.scratch import scratch_path

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYERS = (BRONZE, SILVER, GOLD)

DEFAULT_NAMESPACE = "touchline"

_CATALOG_CONFIG_KEY = "spark.sql.catalogImplementation"

# Held while updating a catalog entry, so that other threads never see it as missing.
_CATALOG_LOCK = RLock()


class Run(NamedTuple):
    """A job run, including its retries. The tables it writes are tagged with its label."""

    label: str


class Warehouse:
    """Manages tables and views by layer and name.

    A table is replaced by writing a new version under `<target>/<layer>/<name>/` and then pointing
    the catalog at it, so the swap is atomic for `read` and views do not need to be redefined.
    Storage is the source of truth: an empty or stale catalog is updated to match it.

    Spark cannot change a table's schema atomically. Plain SQL, which bypasses `read`, may
    therefore briefly fail to find a table while it is re-registered with a new schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        namespaces: Mapping[str, str | None] | None = None,
        default_namespace: str = DEFAULT_NAMESPACE,
    ):
        self.spark = spark
        self.target = files.qualify_path(spark, target)
        overrides = {
            layer: (name or "").strip() for layer, name in (namespaces or {}).items()
        }
        self.namespaces = {
            layer: overrides.get(layer) or default_namespace for layer in LAYERS
        }
        self._attached = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space. Namespaces and files are removed on exit."""
        suffix = uuid4().hex[:8]
        namespaces = {layer: f"{layer}_{suffix}" for layer in LAYERS}
        atexit.register(_drop_namespaces, spark, list(namespaces.values()))
        return cls(spark, scratch_path(spark, "warehouse"), namespaces)

    def name(self, layer: str, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{quote_identifier(self.namespaces[layer])}.{quote_identifier(table)}"

    def has(self, layer: str, table: str) -> bool:
        """Return whether a table or view exists, registering a stored table on first access."""
        with _CATALOG_LOCK:
            is_registered = self.spark.catalog.tableExists(self.name(layer, table))
            if is_registered and (layer, table) in self._attached:
                return True
            versions = self._versions(layer, table)
            if latest := versions.newest():
                self.attach(layer, table, latest.path, versions.read([latest]).schema)
            return is_registered or latest is not None

    def require(self, layer: str, table: str) -> str:
        """Return the SQL name of a table or view, raising `LookupError` if it does not exist."""
        if not self.has(layer, table):
            raise LookupError(f"the {layer} layer of {self.target} has no {table}")
        return self.name(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table or view by name."""
        with _CATALOG_LOCK:
            return self.spark.table(self.require(layer, table))

    def read_one_run(self, layer: str, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read a consistent snapshot of `tables` from the latest run that committed all of them."""
        folders = {table: self._versions(layer, table) for table in tables}
        for candidate in folders[tables[0]].commits():
            run_commits = {
                table: next(
                    (c for c in folder.commits() if c.label == candidate.label), None
                )
                for table, folder in folders.items()
            }
            if all(run_commits.values()):
                return {
                    table: folders[table].read([run_commits[table]]) for table in tables
                }
        raise LookupError(
            f"no run has finished all of {', '.join(tables)} in {self.target}"
        )

    @contextmanager
    def run(self, run_id: str | Run | None = None, *arguments: object) -> Iterator[Run]:
        """Start a run, or resume the incomplete run with the same ID and arguments.

        Reusing the ID of a completed run starts a new one. A job that is a step of another job
        receives the parent's `Run` and executes as part of it.
        """
        if not isinstance(run_id, str):
            yield run_id or Run(uuid4().hex[:12])
            return
        digest = hashlib.sha256(repr((run_id, arguments)).encode()).hexdigest()[:12]
        completed_runs_path = f"{self.target}/_runs/{digest}"
        run_number = len(files.list_names(self.spark, completed_runs_path))
        yield Run(f"{run_id}.{digest}.{run_number}")
        files.make_folder(self.spark, f"{completed_runs_path}/{run_number}")

    def replace(
        self, layer: str, table: str, df: DataFrame, run: Run | None = None
    ) -> bool:
        """Replace a table's schema and data, and return whether a write was needed.

        A `run` resumed after a failure skips the writes it has already committed.
        """
        versions = self._versions(layer, table)
        label = run.label if run else uuid4().hex[:12]
        latest = versions.newest()
        needs_write = latest is None or latest.label != label
        if needs_write:
            latest = versions.write(df, label=label)
        schema = df.schema if needs_write else versions.read([latest]).schema
        self.attach(layer, table, latest.path, schema)
        return needs_write

    def attach(self, layer: str, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table, re-caching it if it was cached."""
        catalog = self.spark.catalog
        name = self.name(layer, table)
        location = files.qualify_path(self.spark, path)
        with _CATALOG_LOCK:
            self._create_namespace(layer)
            exists = catalog.tableExists(name)
            if exists and catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} already exists, and is not a table of this warehouse"
                )
            was_cached = exists and catalog.isCached(name)
            if was_cached:
                catalog.uncacheTable(name)
            if (
                exists
                and self.spark.table(name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string(location)}"
                )
            else:
                if exists:
                    self.spark.sql(f"DROP TABLE {name}")
                catalog.createTable(name, location, "parquet", schema)
            if was_cached:
                catalog.cacheTable(name)
            self._attached.add((layer, table))

    def define_view(self, layer: str, view: str, query: str) -> None:
        """Create or replace a view, which always reflects the current data in its source tables."""
        self._create_namespace(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")

    def cache(self, layer: str, table: str) -> None:
        """Cache a table for all readers. The cache is refreshed when the table is replaced."""
        self.spark.catalog.cacheTable(self.require(layer, table))

    def _versions(self, layer: str, table: str) -> CommitFolder:
        return CommitFolder(self.spark, f"{self.target}/{layer}/{table}")

    def _create_namespace(self, layer: str) -> None:
        # Table data is stored outside the namespace's location, so it survives a DROP SCHEMA.
        namespace = quote_identifier(self.namespaces[layer])
        location = sql_string(f"{self.target}/_namespaces/{layer}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {location}")


def _drop_namespaces(spark: SparkSession, namespaces: Sequence[str]) -> None:
    """Drop the namespaces if the catalog persists beyond the session."""
    if (
        SparkSession.getActiveSession()
        and spark.conf.get(_CATALOG_CONFIG_KEY) != "in-memory"
    ):
        for namespace in namespaces:
            spark.sql(f"DROP SCHEMA IF EXISTS {namespace} CASCADE")
