"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Operators are DataFrame transformations. Documents have an integer ``doc_id`` and a ``text`` column; extra columns
never affect the result, regardless of their names. Output columns overwrite existing columns with the same name.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
