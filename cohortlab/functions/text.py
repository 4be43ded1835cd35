"""Column expressions that turn landed text into typed values.

Lab files are typed by hand at many sites, so every field arrives as text. A
fixed set of tokens means "missing"; numbers may carry white space or an
exponent; anything else that is not a number loads as NULL while the row is
kept. All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as a missing value (the default missing-value markers of the
# tabular reader the lab's original loader used). Matching is exact: case and
# white space matter, so lower-case "none" and " NA" are ordinary values.
MISSING_TOKENS: tuple[str, ...] = (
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

# A decimal number between optional white space: an optional sign, digits with
# at most one point before, among or after them, and an optional exponent.
# Infinities, thousands separators and unit suffixes do not match.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# White space removed around numbers and ids: space, tab, line breaks, form feed.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Whole numbers from minus this, and below it, are in the bigint range.
_WHOLE_LIMIT = 2.0**63


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Removes leading and trailing white space (space, tab, line breaks)."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def nullify_missing(c: Column | str) -> Column:
    """The text itself, or NULL when it is NULL or exactly a missing token."""
    col = as_column(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)


def is_number_text(c: Column | str) -> Column:
    """True when the text is a decimal number by NUMBER_PATTERN."""
    return as_column(c).rlike(NUMBER_PATTERN)


def number_text(c: Column | str) -> Column:
    """The number's text without surrounding white space, or NULL when it is not a number.

    No missing token matches the number pattern, so missing values give NULL too.
    """
    col = as_column(c)
    return F.when(is_number_text(col), strip_space(col))


def finite(value: Column) -> Column:
    """The double itself, or NULL when it is infinite."""
    return F.when((value != F.lit(float("inf"))) & (value != F.lit(float("-inf"))), value)


def whole(value: Column) -> Column:
    """A double as bigint when it is whole and inside the bigint range, else NULL."""
    return F.when((value == F.rint(value)) & (value >= F.lit(-_WHOLE_LIMIT)) & (value < F.lit(_WHOLE_LIMIT)), value.cast("long"))


def to_double(c: Column | str) -> Column:
    """Text to double: NULL for missing tokens, junk and infinite results."""
    return finite(number_text(c).try_cast("double"))


def to_whole(c: Column | str) -> Column:
    """Text to bigint when it is a whole number, else NULL (57.0 gives 57, 61.5 NULL)."""
    return whole(to_double(c))


def is_fractional(c: Column | str) -> Column:
    """True when the text is a number that is not whole, so it cannot load as bigint."""
    value = to_double(c)
    return value.isNotNull() & (value != F.rint(value))


def is_unparsable(c: Column | str) -> Column:
    """True when the text is present, not a missing token, and not a number."""
    col = nullify_missing(c)
    return col.isNotNull() & to_double(c).isNull()
