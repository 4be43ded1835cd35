"""Keys derived from names.

Every id is a pure function of its name: the prefix is removed wherever it
occurs and the rest must be a signed integer. So `sbj007` gives 7 and
`sample1` and `sample001` name the same sample, with no lookup join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.text import as_column, nullify_missing, strip_space

# Name prefixes of the three levels of the model.
PROJECT_PREFIX = "prj"
SUBJECT_PREFIX = "sbj"
SAMPLE_PREFIX = "sample"

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_id(name: Column | str, prefix: str) -> Column:
    """The bigint id in a name, or NULL when the rest is not a signed integer.

    The prefix is case-sensitive and removed at every occurrence; white space
    around the rest is ignored; values outside the bigint range give NULL.
    """
    rest = strip_space(F.replace(nullify_missing(as_column(name)), F.lit(prefix), F.lit("")))
    return F.when(rest.rlike(_INTEGER_PATTERN), rest.try_cast("long"))


def project_id(name: Column | str = "project") -> Column:
    return parse_id(name, PROJECT_PREFIX)


def subject_id(name: Column | str = "subject") -> Column:
    return parse_id(name, SUBJECT_PREFIX)


def sample_id(name: Column | str = "sample") -> Column:
    return parse_id(name, SAMPLE_PREFIX)
