"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schemas import SCHEMAS
from touchline.sources.tables import table_path
from touchline.statements import inline_dependencies


def _to_arrow_table(name, records):
    """Convert dicts to Arrow. The first column defaults to the row number, the others to null."""
    schema = to_arrow_schema(SCHEMAS[name])
    numbered = [
        {schema.names[0]: row_num, **record}
        for row_num, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(numbered, schema)


def table(spark, name, records):
    return spark.createDataFrame(_to_arrow_table(name, records), SCHEMAS[name])


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def write_tables(folder, **records):
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, records.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_tournament(tournament_id="t", name="Cup for Men", year=2000, **extra_fields):
    return dict(
        tournament_id=tournament_id, tournament_name=name, year=year, **extra_fields
    )


def match(
    match_id, home, away, home_score=1, away_score=0, tournament_id="t", **extra_fields
):
    margin = (home_score or 0) - (away_score or 0)
    return {
        "tournament_id": tournament_id,
        "match_id": match_id,
        "match_date": "2000-06-01",
        "home_team_name": home,
        "away_team_name": away,
        "home_team_score": home_score,
        "away_team_score": away_score,
        "result": (
            "home team win" if margin > 0 else "away team win" if margin < 0 else "draw"
        ),
        **extra_fields,
    }


def rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def bag(records):
    """Return the rows as a multiset, with floats rounded to 10 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in record
        )
        for record in records
    )


def database(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    return connection


def select(folder, sql):
    """Run SQL in DuckDB against a data folder's tables and the library's named statements."""
    with database(folder) as connection:
        return connection.sql(inline_dependencies(sql)).fetchall()


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_reads(spark):
    """Yield a one-item list that, on exit, holds the number of rows read from files and caches."""
    sc, counts = spark.sparkContext._jsc.sc(), [0]
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        # Skipped stages are evicted from the status store first, so they may be missing.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts[0] += sc.statusStore().lastStageAttempt(stage_id).inputRecords()


def within_one_edit(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_connected_components(nodes, edges):
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in components.items()]
