"""Prepare text corpora for language-model training: score, filter, deduplicate and pack them.

The operators read `doc_id` (an integer) and `text` from a DataFrame of documents. Other columns are
ignored or passed through unchanged, regardless of name. The rest of the library does not import
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
