"""Text normalisation and SQL quoting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Placeholder given name in the source data for players who go by a single name.
NO_GIVEN_NAME = "not applicable"


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, preventing `${...}` variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote a column, table or namespace name."""
    return "`" + name.replace("`", "``") + "`"


def strip_sql(column: str) -> str:
    """Build the SQL expression equivalent to `strip`."""
    return f"btrim({column}, {sql_string(WHITE_SPACE)})"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column) -> Column:
    """Normalise text to Unicode NFC and lowercase it for case-insensitive comparison.

    Spark has no normalisation function, so this calls its bundled ICU. ASCII text skips the call.
    """
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.lower(
        F.when(F.octet_length(text) > F.length(text), nfc_text).otherwise(text)
    )
