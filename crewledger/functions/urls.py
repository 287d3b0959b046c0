"""URL components for traffic reports. Tracker URLs are often malformed, so they are split as strings, not parsed."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

from crewledger.functions import ColumnOrName
from crewledger.functions.text import part, remove_substrings

# Scheme prefixes, in the order in which they are removed.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and port: everything between the scheme and the first ``/`` or ``?``."""
    return regexp_extract(
        remove_substrings(url, APP_SCHEME, *WEB_SCHEMES), "^[^/?]*", 0
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path without its leading ``/`` or query string. Input with no ``/`` or ``?`` is a bare path."""
    address = remove_substrings(url, *WEB_SCHEMES)
    return when(
        address.rlike("[/?]"), regexp_extract(address, "/([^?]*)", 1)
    ).otherwise(address)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value between the first ``name=`` and the next ``&``, or null if missing or empty."""
    return nullif(part(part(url, f"{name}=", 2), "&", 1), lit(""))
