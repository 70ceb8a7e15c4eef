"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Null text is treated as empty, and
words are delimited by ASCII whitespace. Each module's docstring describes its algorithm, and
``README.md`` in this folder shows how the modules fit together.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
