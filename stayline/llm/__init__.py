"""Text corpus preprocessing for language-model training.

Most operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``.
They process whole texts, treat null text as empty and ignore all other columns, regardless of
name. Filtering operators pass those columns through unchanged. Empty input gives an empty
result. Each operator documents how it handles ties, duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
