"""Atomic Parquet writes for jobs that can be interrupted and rerun.

Each write goes to a new numbered folder and is committed once Spark writes the `_SUCCESS` marker.
Commits are never modified or deleted, so readers never see a partial write and their files stay
available for as long as they need them. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.actions import cached
from touchline.operators.joins import lookup, semi_join
from touchline.operators.pruning import build_key_range_filter
from touchline.sources import files
from touchline.sources.scratch import materialize

_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{10})-(?P<attempt>[0-9a-f]{8})-(?P<label>[\w.-]+)"
)

# Keep Parquet pages small, since a single-key lookup must decode at least one full page.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


class Commit(NamedTuple):
    """A completed write. The label identifies the run or batch that produced it."""

    number: int
    label: str
    path: str


class CommitFolder:
    """A folder of numbered commits, holding either table snapshots or appended batches."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path
        self.options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            **(options or {}),
        }
        self._written_schemas = {}

    def commits(self, before: int | None = None) -> Iterator[Commit]:
        """Yield completed commits, newest first, deduplicating retries by commit number."""
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _COMMIT_NAME_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            is_candidate = match and (before is None or int(match["number"]) < before)
            if is_candidate and files.exists(self.spark, f"{path}/_SUCCESS"):
                before = int(match["number"])
                yield Commit(before, match["label"], path)

    def newest(self, before: int | None = None) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(self.commits(before), None)

    def write(
        self, df: DataFrame, number: int | None = None, label: str = "rows"
    ) -> Commit:
        """Write `df` as commit `number` (default: the next). Retrying a number adds no rows."""
        if number is None:
            latest = self.newest()
            number = latest.number + 1 if latest else 0
        name = f"{number:010d}-{uuid4().hex[:8]}-{label}"
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '.', '-' and '_': {label!r}"
            )
        path = f"{self.path}/{name}"
        df.write.options(**self.options).parquet(path)
        self._written_schemas[path] = df.schema
        return Commit(number, label, path)

    def read(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the given commits into a single DataFrame."""
        paths = [commit.path for commit in commits]
        if not paths:
            raise FileNotFoundError(f"no finished write in {self.path}")
        reader = self.spark.read
        if paths[0] in self._written_schemas:
            reader = reader.schema(self._written_schemas[paths[0]])
        return reader.parquet(*map(files.literal, paths))

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read the latest commit, for tables where each commit is a full snapshot."""
        latest = self.newest(before)
        return self.read([latest] if latest else [])

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all commits, for tables where each commit is an appended batch."""
        return self.read(self.commits(before))


class UpsertTable:
    """A merge-on-read table where each commit replaces all rows for the keys it contains.

    A commit stores only its own rows, and reads take each key from its latest commit. Rows are
    sorted by key, so key lookups can skip files and pages that cannot match.

    Every `fold` commits are compacted into one segment, every `fold` such segments into a larger
    one, and so on. Reads therefore open few segments, and write amplification is logarithmic.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], fold: int = 8
    ):
        self.key = key
        self.fold = fold
        # A compacted segment is labeled with the number of the first commit it covers.
        self.bases = CommitFolder(spark, f"{path}/base", _SMALL_PAGE_OPTIONS)
        self.changes = CommitFolder(spark, f"{path}/changes", _SMALL_PAGE_OPTIONS)

    def replace(self, df: DataFrame, number: int, since: int = 0) -> None:
        """Write a base segment covering commits `since` to `number` (default: the whole table)."""
        self.bases.write(
            _with_commit_number(df, number).orderBy(*self.key), number, str(since)
        )

    def upsert(self, df: DataFrame, number: int, label: str = "rows") -> Commit:
        """Replace the rows for every key in `df`, including null keys."""
        sorted_df = _with_commit_number(df, number).sortWithinPartitions(*self.key)
        commit = self.changes.write(sorted_df, number, label)
        compaction_size = 1
        while (number + 1) % (compaction_size * self.fold) == 0:
            compaction_size *= self.fold
        if compaction_size > 1:
            since = number + 1 - compaction_size
            self.replace(self._overlay(self._parts(number + 1, since)), number, since)
        return commit

    def combine(
        self,
        updates_df: DataFrame,
        number: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Union `updates_df` with the existing rows for its keys, apply `merge_fn` and upsert.

        Returns the rows for those keys before and after the upsert.
        """
        if not self._parts(number):
            return updates_df.filter("false"), self.read_change(
                self.upsert(merge_fn(updates_df), number)
            )
        with cached(updates_df) as updates_df:
            existing_df = self.read(number, only=updates_df)
            return existing_df, self.read_change(
                self.upsert(merge_fn(updates_df.unionByName(existing_df)), number)
            )

    def add(self, increments_df: DataFrame, number: int) -> DataFrame:
        """Add `increments_df` to the per-key totals and return the updated rows. Sums skip nulls."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.key
        ]
        return self.combine(
            increments_df, number, lambda df: df.groupBy(*self.key).agg(*sum_exprs)
        )[1]

    def read_change(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        return self.changes.read([commit]).drop("_commit")

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a commit and limited to keys in `only`."""
        return self._overlay(self._parts(before), only)

    def _overlay(
        self, segments: list[Commit], only: DataFrame | None = None
    ) -> DataFrame:
        """Merge segments, keeping each key's rows from the latest commit that contains it."""
        key = F.struct(*self.key).alias("_key")
        df = self.changes.read(segments)
        if only is not None:
            pruned_df = df.filter(build_key_range_filter(only, self.key[:2])).select(
                "*", key
            )
            df = materialize(
                semi_join(pruned_df, only.select(key), "_key").drop("_key")
            )
        if len(segments) > 1:
            updates_df = df.filter(F.col("_commit") > segments[-1].number)
            latest_commits_df = updates_df.groupBy(key).agg(
                F.max("_commit").alias("_newest")
            )
            is_latest = F.col("_newest").isNull() | (
                F.col("_commit") == F.col("_newest")
            )
            df = lookup(df.select("*", key), latest_commits_df, "_key", "left").filter(
                is_latest
            )
        return df.drop("_key", "_commit", "_newest")

    def _parts(self, before: int | None, since: int = 0) -> list[Commit]:
        """Return the fewest segments covering the commits in `[since, before)`, newest first."""
        base, segments = self.bases.newest(before), []
        for change in self.changes.commits(before):
            if change.number < since or base and change.number <= base.number:
                break
            segments.append(change)
        if base and base.number >= since:
            base_start = int(base.label)
            segments += [
                base,
                *(self._parts(base_start, since) if base_start > since else []),
            ]
        return segments


def _with_commit_number(df: DataFrame, number: int) -> DataFrame:
    return df.withColumn("_commit", F.lit(number).cast("long"))
