"""Operators that prepare text corpora for language-model training, one module each.

The functions that run on executors are sent there with the query, so a cluster needs
numpy, pandas and pyarrow (and the tokenizers, zstandard packages for encoding), but not
this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
