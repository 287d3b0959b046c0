"""Per-row reductions over array columns, which need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_max, concat, lit, struct, transform

from crewledger.functions import ColumnOrName


def latest_element(
    elements: ColumnOrName,
    time_field: str,
    where: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the latest element by ``time_field``, or null. Null times rank oldest; ties go to the higher index."""
    candidates = F.filter(elements, where) if where else elements
    ranked = transform(
        candidates,
        lambda item, position: struct(item[time_field], position, item.alias("item")),
    )
    return array_max(ranked)["item"]


def format_list(elements: ColumnOrName) -> Column:
    """Format an array as a string, e.g. ``[a,b]``."""
    return concat(lit("["), array_join(elements, ","), lit("]"))
