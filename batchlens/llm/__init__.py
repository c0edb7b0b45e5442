"""Operators for preparing language-model training data.

Functions that run inside Spark's Python workers are shipped by value, so the
executors need numpy and pyarrow (and tokenizers for the token jobs) but not
this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
