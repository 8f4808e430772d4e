"""Read and write UTF-8 CSV tables with a header, as one file or a folder of part files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.csv_text import (
    inferred_type,
    integer_sql,
    split_fields,
    value_sql,
)
from touchline.functions.text import quote_identifier, sql_string
from touchline.sources.csv_records import assemble_records, read_lines

_CSV_OPTIONS = dict(
    header=True,
    encoding="UTF-8",
    escape='"',
    charToEscapeQuoteEscaping='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows to a new folder of CSV files. Nulls are written as empty fields."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV table with exactly the columns in its header.

    Column types are looked up by name in `schema`, and inferred for columns not listed there.
    Missing-value tokens and missing fields become null. To avoid silent data loss, the read fails
    on an unclosed quote, an extra field or a non-integer value in an integer column. Quarantining
    malformed records is left to the delivery jobs.
    """
    raw_df = _read_as_strings(spark, path)
    column_types = {field.name: field.dataType.simpleString() for field in schema or ()}
    untyped_columns = [name for name in raw_df.columns if name not in column_types]
    if untyped_columns:
        inferred_types = raw_df.agg(
            *[inferred_type(quote_identifier(name)) for name in untyped_columns]
        ).first()
        column_types.update(zip(untyped_columns, inferred_types))
    return raw_df.select(
        *[
            _cast_column(name, column_types[name], path).alias(name)
            for name in raw_df.columns
        ]
    )


def _cast_column(name: str, data_type: str, path: str) -> Column:
    quoted_name = quote_identifier(name)
    if data_type != "bigint":
        return F.expr(value_sql(quoted_name)).cast(data_type)
    error_prefix = sql_string(f"{name} in {path} is not an integer: ")
    error_sql = f"IF({value_sql(quoted_name)} IS NULL, NULL, raise_error({error_prefix} || {quoted_name}))"
    return F.expr(f"coalesce({integer_sql(quoted_name)}, {error_sql})")


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every column as a string."""
    files_df, chunks_df = assemble_records(read_lines(spark.read, path))
    unclosed_path_expr = F.min(F.when(F.col("unclosed"), F.col("path")))
    header, max_header, unclosed_path = files_df.agg(
        F.min("header"), F.max("header"), unclosed_path_expr
    ).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    if unclosed_path:
        raise ValueError(f"a quote in {unclosed_path} is never closed")
    if header != max_header:
        raise ValueError(f"the files of {path} have different headers")

    def validate_field_count(fields: Column) -> Column:
        error_prefix = F.lit(f"a record in {path} has more fields than its header: ")
        error_expr = F.raise_error(
            F.concat(error_prefix, F.left(F.array_join(fields, ","), F.lit(200)))
        )
        return F.when(F.size(fields) > len(header), error_expr).otherwise(fields)

    records = F.explode(
        F.transform(F.transform("records", split_fields), validate_field_count)
    )
    columns = [
        F.get("fields", index).alias(name)
        for index, name in enumerate(_deduplicate_column_names(header))
    ]
    return chunks_df.select(records.alias("fields")).select(*columns)


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Return the header names, appending the column index to empty or duplicate ones."""
    names = []
    for index, name in enumerate(header):
        is_usable = name and name.lower() not in map(str.lower, names)
        names.append(name if is_usable else f"{name}_c{index}")
    return names
