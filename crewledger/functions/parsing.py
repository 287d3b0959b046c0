"""Strict parsing of strings from external feeds. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get_json_object,
    lit,
    regexp_extract,
    replace,
    when,
)

from crewledger.functions import ColumnOrName, as_column

# Matches yyyy/MM/dd HH:mm:ss.SSSSSS with no leading or trailing characters.
FEED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def feed_time(text: ColumnOrName) -> Column:
    """A time like ``2024/05/18 16:44:48.038105``, if the calendar has it."""
    text = as_column(text)
    return when(
        text.rlike(FEED_TIMESTAMP_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz"),
    )


def parse_digits(text: ColumnOrName, max_digits: int, data_type: str) -> Column:
    """Parse a string of one to ``max_digits`` ASCII digits as ``data_type``."""
    return regexp_extract(text, rf"\A[0-9]{{1,{max_digits}}}\z", 0).try_cast(data_type)


def is_json(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one JSON value.

    Spark's parsers ignore content after the first value, so a sentinel is appended and must parse as the next element.
    """
    sentinel = "end of text"
    values = from_json(
        concat(lit("["), text, lit(f',"{sentinel}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(array(lit(sentinel)))


def json_value(text: ColumnOrName, path: str) -> Column:
    """Extract the value at a JSON path as a string. Return null unless the entire input is valid JSON."""
    return when(is_json(text), get_json_object(text, path))
