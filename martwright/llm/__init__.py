"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Ids may be duplicated or null, and
other columns, whatever their names, are either ignored or passed through. Each operator's
docstring describes how it handles nulls, empty texts and duplicate rows. Empty input always
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
