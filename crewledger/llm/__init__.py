"""Operators that turn a raw corpus into training data for language models.

Document DataFrames have ``doc_id`` and ``text``; embedding DataFrames have ``vec_id`` and ``embedding``. Operators
select only the columns they need, so extra columns never collide with intermediate ones. Python tasks process their
input in batches, so memory usage scales with the longest text rather than with corpus size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
