"""Prepare text corpora for language-model training: filtering, deduplication, tokenisation and storage.

Documents are DataFrames with an integer `doc_id` and a `text` column. Operators select only the columns they need,
so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
