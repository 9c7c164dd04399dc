"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
