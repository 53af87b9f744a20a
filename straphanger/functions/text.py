"""Column expressions for cleaning text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import split, trim, when

# Placeholders that fare terminals write for missing values, compared after trimming.
MISSING_MARKERS = ("", "~", "NULL")


def null_if_missing(column: str) -> Column:
    """Return the trimmed text, or null if it is a missing-value placeholder."""
    trimmed = trim(column)
    return when(~trimmed.isin(*MISSING_MARKERS), trimmed)


def is_blank(column: str) -> Column:
    """Return whether the text is empty or all spaces. Null is not considered blank."""
    return trim(column).eqNullSafe("")


def lines(column: str) -> Column:
    """Split the text into lines on LF or CRLF."""
    return split(column, r"\r?\n")
