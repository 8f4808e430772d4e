"""Exact column profiles."""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from touchline.functions.text import quote_identifier
from touchline.models.sides import sum_columns
from touchline.operators.joins import union_all

# How much one task aggregates at a time: bytes of rows before the shuffle, and cells after it.
BYTES_PER_COUNT = 32 << 20
CELLS_PER_TASK = 4_000_000

_VALUE_FIELDS = {"slot": pa.int32(), "number": pa.int64(), "text": pa.string()}
_COUNTS_SCHEMA = pa.schema(_VALUE_FIELDS | {"rows": pa.int64()})


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and distinct counts, min, max and most frequent value.

    Each table is scanned once, and value counts are pre-aggregated before the shuffle. The number
    of shuffle partitions scales with the input size to keep per-task memory bounded.
    Integers are compared numerically and all other types as strings.
    """
    all_columns = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    spark = next(iter(tables.values())).sparkSession
    partial_counts = union_all(
        _compute_partial_counts(
            df, first_slot=all_columns.index((table, df.columns[0]))
        )
        for table, df in tables.items()
    )
    row_widths = union_all(
        df.select(F.lit(len(df.columns)).alias("n")) for df in tables.values()
    )
    cell_count = row_widths.agg(F.sum("n")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cell_count // CELLS_PER_TASK + 1
    )
    frequencies = (
        partial_counts.repartition(num_partitions, *_VALUE_FIELDS)
        .groupBy(*_VALUE_FIELDS)
        .agg(*sum_columns("rows"))
    )
    # Add a zero count per column so that empty tables still appear in the profile.
    zero_counts = spark.range(len(all_columns), numPartitions=1).selectExpr(
        "int(id) AS slot", "0L AS rows"
    )

    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    mode = F.min(
        F.when(
            is_not_null, F.struct((-F.col("rows")).alias("rarity"), "number", "text")
        )
    )
    table_names, column_names = (F.lit(list(values)) for values in zip(*all_columns))
    return (
        union_all([frequencies, zero_counts])
        .groupBy("slot")
        .agg(
            F.get(table_names, F.col("slot")).alias("table_name"),
            F.get(column_names, F.col("slot")).alias("column_name"),
            F.sum("rows").alias("row_count"),
            F.sum(F.when(~is_not_null, F.col("rows"))).alias("null_rows"),
            F.count_if(is_not_null).alias("distinct_values"),
            _as_text(F.min("number"), F.min("text")).alias("min_value"),
            _as_text(F.max("number"), F.max("text")).alias("max_value"),
            _as_text(mode["number"], mode["text"]).alias("top_value"),
            F.zeroifnull(-mode["rarity"]).alias("top_rows"),
        )
        .drop("slot")
    )


def _compute_partial_counts(rows: DataFrame, first_slot: int) -> DataFrame:
    """Compute partial row counts by column index (`slot`) and value (`number` or `text`).

    A value gets one partial count for each chunk of rows that contains it.
    """
    cast_exprs = []
    for slot, field in enumerate(rows.schema, first_slot):
        sql_type = "bigint" if isinstance(field.dataType, IntegralType) else "string"
        cast_exprs.append(f"{sql_type}({quote_identifier(field.name)}) AS slot_{slot}")
    count_fn = partial(
        _count_values, first_slot=first_slot, stretch_bytes=BYTES_PER_COUNT
    )
    return rows.selectExpr(*cast_exprs).mapInArrow(
        count_fn, from_arrow_schema(_COUNTS_SCHEMA)
    )


def _count_values(
    batches: Iterator[pa.RecordBatch], first_slot: int, stretch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _buffer_batches(batches, stretch_bytes):
        for slot, column in enumerate(chunk.columns, first_slot):
            values, counts = column.value_counts().flatten()
            nulls = pa.nulls(len(counts))
            value_cols = (
                (values, nulls) if pa.types.is_integer(values.type) else (nulls, values)
            )
            slots = pa.repeat(slot, len(counts))
            yield pa.record_batch(
                [slots, *value_cols, counts], _COUNTS_SCHEMA.names
            ).cast(_COUNTS_SCHEMA)


def _buffer_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _as_text(number: Column, text: Column) -> Column:
    return F.coalesce(number.cast("string"), text)
