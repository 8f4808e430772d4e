"""Column expressions for dates and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import sql_string

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_iso_date_sql(column: str) -> str:
    """Build the SQL expression for `parse_iso_date`."""
    return f"CASE WHEN {column} RLIKE {sql_string(_ISO_DATE)} THEN try_cast({column} AS DATE) END"


def parse_iso_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates.

    A cast alone would also accept `1999`, `1999-7-4` and padded text.
    """
    return F.expr(parse_iso_date_sql(column))


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return (year - F.pmod(year, F.lit(10))).cast("long")
