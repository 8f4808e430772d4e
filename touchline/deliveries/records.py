"""Validate delivered records and map their fields to schema columns using each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.csv_text import (
    ends_in_quotes,
    integer_sql,
    split_fields,
    value_sql,
)
from touchline.schemas import INTEGER, RAW_TABLES, SCHEMAS


def _map_columns_to_header() -> Column:
    """Map each column of a chunk's target table to its `position` in the file header.

    Positions are zero-based, with -1 for a column that is missing from the file.
    """
    when_clauses = []
    for table in RAW_TABLES:
        columns = ", ".join(
            f"struct('{field.name}' AS name, {field.dataType == INTEGER} AS is_integer, "
            f"int(array_position(header, '{field.name}') - 1) AS position)"
            for field in SCHEMAS[table]
        )
        when_clauses.append(f"WHEN '{table}.csv' THEN array({columns})")
    return F.expr(f"CASE file_name {' '.join(when_clauses)} END")


def validate_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record with its `fields`, column `positions` and any error in `fault`.

    A record is invalid if it has an unclosed quote, more fields than its header, or a non-integer
    value in an integer column.
    """
    file_columns = chunks_df.drop("header", "records", "file_records").columns
    field = "get(fields, c.position)"
    is_invalid_integer = (
        f"{integer_sql(field)} IS NULL AND {value_sql(field)} IS NOT NULL"
    )
    first_invalid_column = F.expr(
        f"get(filter(integers, c -> {is_invalid_integer}), 0)"
    )
    malformed_reason = F.when(ends_in_quotes(F.col("record")), "unclosed_quote").when(
        F.size("fields") > F.col("width"), "too_many_fields"
    )
    is_well_formed = F.col("malformed").isNull()
    error = F.struct(
        F.coalesce("malformed", F.lit("bad_integer")).alias("reason"),
        F.col("first_bad.name").alias("column_name"),
        F.get("fields", F.col("first_bad.position")).alias("bad_value"),
        "record",
    )
    return (
        chunks_df.withColumn("bound", _map_columns_to_header())
        .selectExpr(
            *file_columns,
            "records",
            "size(header) AS width",
            "bound.position AS positions",
            "filter(bound, c -> c.is_integer) AS integers",
        )
        .withColumn("record", F.explode("records"))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("malformed", malformed_reason)
        .withColumn("first_bad", F.when(is_well_formed, first_invalid_column))
        .withColumn(
            "fault", F.when(~is_well_formed | F.col("first_bad").isNotNull(), error)
        )
        .select(*file_columns, "positions", "fields", "fault")
    )


def parse_valid_records(
    validated_df: DataFrame, table: str, *file_columns: str
) -> DataFrame:
    """Cast one table's valid records to its schema, with `file_columns` prepended.

    Missing columns, missing fields and missing-value tokens become null.
    """
    # Spark would push a filter on `fault` below the split, and repeat the split for every column.
    valid_fields = F.explode(F.when(F.col("fault").isNull(), F.array("fields"))).alias(
        "fields"
    )
    valid_df = validated_df.filter(F.col("file_name") == f"{table}.csv").select(
        *file_columns, "positions", valid_fields
    )
    cast_exprs = []
    for index, field in enumerate(SCHEMAS[table]):
        value = value_sql(f"get(fields, positions[{index}])")
        cast_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"
        )
    return valid_df.selectExpr(*file_columns, *cast_exprs)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return rejected records with the `reason`, first invalid column and value, and raw text."""
    error_columns = F.inline(F.array_compact(F.array("fault")))
    return validated_df.select("*", error_columns).drop("positions", "fields", "fault")
