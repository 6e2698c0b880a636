"""Column expressions for parsing whitespace-delimited run and qrels files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default first topic number of a campaign.
FIRST_TOPIC = 401

ASCII_SPACE = " \t\n\v\f\r"

_NUMBER_PATTERN = (
    r"\A[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\z"
)
_WHOLE_NUMBER_PATTERN = r"\A(?:0|[1-9]\d*+)\z"
_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})


def split_fields(line: Column) -> Column:
    """Split a line on consecutive ASCII whitespace into an array of fields.

    The single-row ``explode`` blocks predicate pushdown, so the line is split once instead of
    once per filter on a field.
    """
    return F.explode(F.array(F.regexp_extract_all(line, F.lit(r"\S+"), 0)))


def to_number(text: Column) -> Column:
    """Parse decimal notation, scientific notation or infinity as a double; otherwise return null.

    A plain cast would also accept ``nan``, ``1d`` and hexadecimal floats.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_grade(text: Column) -> Column:
    """Parse a relevance grade, truncating toward zero.

    Returns 0 if the value is missing, malformed or outside the 32-bit integer range.
    """
    return F.coalesce(to_number(text).try_cast("int"), F.lit(0))


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether a name matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    return name.like(pattern.translate(_GLOB_TO_LIKE))


def is_topic_number(
    topic: Column, first: int = FIRST_TOPIC, last: int | None = None
) -> Column:
    """Check whether a topic ID is a canonical integer between ``first`` and ``last``, inclusive.

    IDs are compared by length and then lexicographically, so long IDs cannot overflow.
    """

    def to_sort_key(digits: Column) -> Column:
        return F.struct(F.length(digits).alias("length"), digits.alias("digits"))

    is_valid = topic.rlike(_WHOLE_NUMBER_PATTERN) & (
        to_sort_key(topic) >= to_sort_key(F.lit(str(first)))
    )
    if last is not None:
        is_valid &= to_sort_key(topic) <= to_sort_key(F.lit(str(last)))
    return F.coalesce(is_valid, F.lit(False))
