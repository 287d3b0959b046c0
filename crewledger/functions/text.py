"""String helpers for case folding, keyword matching and surrogate keys."""

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    replace,
    split_part,
    translate,
    when,
)

from crewledger.functions import ColumnOrName, as_column

# Matches one or more non-alphanumeric ASCII characters.
ASCII_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]+"


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase a-z only, so non-ASCII letters never map to the ASCII letters used in codes."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def remove_separators(text: ColumnOrName) -> Column:
    """Remove non-alphanumeric ASCII characters, such as whitespace and punctuation."""
    return regexp_replace(text, ASCII_SEPARATORS, "")


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether a string contains any keyword as a literal substring, ignoring ASCII case."""
    patterns = [re.escape(keyword) for keyword in keywords]
    return (
        as_column(text).rlike("(?i)" + "|".join(patterns)) if patterns else lit(False)
    )


def find_first_keyword(
    text: ColumnOrName, keywords: Iterable[str] | Mapping[str, str], default: str
) -> Column:
    """Return the first of ``keywords`` found in ``text`` (its label, for a mapping), or ``default`` if none match."""
    labels = (
        keywords
        if isinstance(keywords, Mapping)
        else {keyword: keyword for keyword in keywords}
    )
    matches = (
        when(as_column(text).contains(keyword), label)
        for keyword, label in labels.items()
    )
    return coalesce(*matches, lit(default))


def part(text: ColumnOrName, delimiter: str, index: int) -> Column:
    """Split a string and return the part at a 1-based index (-1 is the last), or an empty string if out of range."""
    return split_part(as_column(text), lit(delimiter), lit(index))


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    text = as_column(text)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return concat(first, lit(" "), last)


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the values joined by ``-``, treating nulls as empty strings."""
    return md5(
        concat_ws(
            "-",
            *(coalesce(as_column(column).cast("string"), lit("")) for column in columns)
        )
    )
