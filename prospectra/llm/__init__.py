"""Operators that turn a crawled corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column; some operators also read ``lang`` or
``source``. A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Each operator documents how it handles nulls, ties, duplicate rows and extra columns. All operators process
texts without truncation and return empty output for empty input. :mod:`prospectra.llm.jobs` applies them to stored
tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its tasks without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
