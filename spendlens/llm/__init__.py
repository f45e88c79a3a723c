"""Operators that turn a raw text corpus into training data. See ``README.md`` in this folder."""

import sys

from pyspark import cloudpickle

# Pickle the task functions of all submodules by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
