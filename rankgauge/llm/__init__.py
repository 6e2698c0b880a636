"""Prepare a text corpus for training a language model.

The operators cover language identification, deduplication, benchmark decontamination, PII
detection, quality scoring, embedding search, page archiving, data mixing and sharding. See
``README.md`` in this directory for usage. Nothing else in the library depends on this package.

Its functions are pickled by value with the tasks that use them, so executors need NumPy, PyArrow
and pyahocorasick but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
