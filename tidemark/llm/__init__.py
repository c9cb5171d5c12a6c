"""Prepare text for training language models: filter, scan, deduplicate, mix and pack it.

A documents table has an integer ``doc_id`` column and a ``text`` column. Every operator processes the full
text, treats null text as an empty string, and ignores all other columns regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
