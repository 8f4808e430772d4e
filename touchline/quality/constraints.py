"""Not-null, uniqueness and foreign-key checks. Each reports violations instead of raising."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup, union_all
from touchline.operators.versions import filter_not_null

REQUIRED_COLUMNS = {
    "tournaments": ("tournament_id", "tournament_name", "year"),
    "matches": ("match_id", "tournament_id", "home_team_name", "away_team_name"),
    "players": ("player_id",),
    "goals": ("goal_id", "match_id", "player_id"),
}

NATURAL_IDS = {
    "tournaments": "tournament_id",
    "matches": "match_id",
    "players": "player_id",
    "goals": "goal_id",
}

# (child table, parent table) pairs, where the child references the parent's natural key.
FOREIGN_KEYS = (("matches", "tournaments"), ("goals", "matches"), ("goals", "players"))


class KeyTestsFailed(ValueError):
    """Raised when tables fail the required key constraint checks."""


def has_null_required_column(table: str) -> Column:
    """Return a predicate that is true when any required column of a raw table is null."""
    return reduce(or_, map(F.isnull, REQUIRED_COLUMNS[table]))


def count_nulls(
    tables: Mapping[str, DataFrame],
    required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return one row per required column with its `null_rows` count, scanning each table once."""

    def count_table_nulls(table: str) -> DataFrame:
        checks = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.isnull(name)).alias("null_rows"),
            )
            for name in required_columns[table]
        ]
        totals = tables[table].agg(
            F.count("*").alias("row_count"), F.array(*checks).alias("tests")
        )
        return totals.select(
            F.lit(table).alias("table_name"), "row_count", F.inline("tests")
        )

    passed = (F.col("null_rows") == 0).alias("passed")
    null_counts = union_all(map(count_table_nulls, required_columns))
    return null_counts.select(
        "table_name", "column_name", "row_count", "null_rows", passed
    )


def find_duplicate_ids(
    tables: Mapping[str, DataFrame], natural_ids: Mapping[str, str] = NATURAL_IDS
) -> DataFrame:
    """Return duplicate ids. A `versions` count above one means the id has conflicting rows.

    Ids are counted first, so row contents are compared only for duplicates. The comparison
    shuffles a 128-bit hash of each row instead of its full contents.
    """

    def find_table_duplicates(table: str) -> DataFrame:
        df, key = tables[table], natural_ids[table]
        row_hash = F.unhex(F.md5(F.to_json(F.struct("*").dropFields("key_id"))))
        hashed_df = df.select(
            F.col(key).alias("id_value"), row_hash.alias("content"), "key_id"
        )
        duplicates = lookup(
            hashed_df, _count_duplicate_ids(df, key), "id_value", "left_semi"
        )
        id_stats = duplicates.groupBy("id_value").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("content").alias("versions"),
            F.max("key_id").alias("latest_key_id"),
        )
        return id_stats.select(F.lit(table).alias("table_name"), "*")

    return union_all(map(find_table_duplicates, natural_ids))


def _count_ids(df: DataFrame, key: str, *child_dfs: DataFrame) -> DataFrame:
    """Return each id's `row_count` in `df`, or in `child_dfs` if the id is `missing` from `df`.

    This serves both the uniqueness and foreign-key checks, so one query runs both on one shuffle.
    """
    references = [
        child_df.select(key, F.lit(True).alias("used")) for child_df in child_dfs
    ]
    ids = filter_not_null(union_all([df.select(key), *references]), key)
    child_count = F.count("used") if child_dfs else F.lit(0)
    parent_count = F.count("*") - child_count
    return ids.groupBy(F.col(key).alias("id_value")).agg(
        (parent_count == 0).alias("missing"),
        F.when(parent_count == 0, child_count)
        .otherwise(parent_count)
        .alias("row_count"),
    )


def _count_duplicate_ids(df: DataFrame, key: str, *child_dfs: DataFrame) -> DataFrame:
    return (
        _count_ids(df, key, *child_dfs)
        .filter("NOT missing AND row_count > 1")
        .drop("missing")
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Return non-null foreign keys missing from the parent table, with a row count for each."""

    def find_orphans(child: str, parent: str) -> DataFrame:
        key = NATURAL_IDS[parent]
        id_counts = _count_ids(tables[parent], key, tables[child])
        return id_counts.filter("missing").select(
            F.lit(child).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col("id_value").alias("missing_id"),
            F.col("row_count").alias("orphan_rows"),
        )

    return union_all(find_orphans(child, parent) for child, parent in foreign_keys)


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the not-null, uniqueness and foreign-key checks and return `failing_rows` per failure."""

    def get_child_dfs(table: str) -> list[DataFrame]:
        return [tables[child] for child, parent in FOREIGN_KEYS if parent == table]

    duplicates = union_all(
        _count_duplicate_ids(tables[table], key, *get_child_dfs(table)).withColumns(
            {"table_name": F.lit(table), "column_name": F.lit(key)}
        )
        for table, key in NATURAL_IDS.items()
    )
    # Predicate pushdown lets the scan skip row groups and pages with no nulls in these columns.
    rows_with_nulls = {
        table: tables[table].filter(has_null_required_column(table))
        for table in REQUIRED_COLUMNS
    }
    checks = {
        "not_null": (count_nulls(rows_with_nulls), "null_rows"),
        "unique": (duplicates, "row_count"),
        "relationship": (find_orphan_keys(tables), "orphan_rows"),
    }
    check_results = [
        df.withColumns({"test": F.lit(check_name), "failing_rows": F.col(count_col)})
        for check_name, (df, count_col) in checks.items()
    ]
    return (
        union_all(check_results)
        .filter(F.col("failing_rows") > 0)
        .groupBy("test", "table_name", "column_name")
        .agg(F.sum("failing_rows").alias("failing_rows"))
    )


def require_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `KeyTestsFailed` if any check fails, with one message line per failed check."""
    if violations := find_constraint_violations(tables).collect():
        template = "{test} fails on {table_name}.{column_name}: {failing_rows} rows"
        raise KeyTestsFailed(
            "\n".join(template.format(**row.asDict()) for row in sorted(violations))
        )
