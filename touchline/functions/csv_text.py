"""Parse CSV text into records, fields and values.

A double quote opens a quoted value only at the start of a field and is literal anywhere else.
Inside a quoted value, quotes are escaped by doubling, and commas and line breaks are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import sql_string

# Tokens treated as null when they match an entire field: the defaults of `pandas.read_csv`.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_IN_RECORD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"(?!\A\x{{FEFF}}|\r?(?:\n|\z)){_FIELD_IN_RECORD}(?:,{_FIELD_IN_RECORD})*+"
_FIELD = rf'((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_TYPES_BY_WIDTH = ("bigint", "double", "string")


def split_records(content: Column | str) -> Column:
    """Split CSV text into records, header included. Drop line endings, empty lines and the BOM."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    raw_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    inner, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
        for group in (1, 2)
    )
    value = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), value).otherwise(field)


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line or record ends inside an unclosed quoted value."""
    full_text = F.concat(F.lit('"'), text) if starts_in_quotes else text
    return F.when(text.contains('"'), full_text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def value_sql(field: str) -> str:
    """Build SQL that returns a field's text, or null if it is a missing-value token."""
    return (
        f"IF({field} IN ({', '.join(map(sql_string, MISSING_VALUES))}), NULL, {field})"
    )


def integer_sql(field: str) -> str:
    """Build SQL that parses optionally signed digits as BIGINT; null if invalid or out of range."""
    return (
        f"IF({field} RLIKE {sql_string(_INTEGER)}, try_cast({field} AS BIGINT), NULL)"
    )


def inferred_type(field: str) -> Column:
    """Return an aggregate for the narrowest type fitting all values, or `double` if none exist."""
    type_rank = (
        F.when(F.expr(integer_sql(field)).isNotNull(), 0)
        .when(F.expr(field).rlike(_DECIMAL), 1)
        .when(F.expr(value_sql(field)).isNotNull(), 2)
    )
    return F.coalesce(
        F.get(F.lit(list(_TYPES_BY_WIDTH)), F.max(type_rank)), F.lit("double")
    )
