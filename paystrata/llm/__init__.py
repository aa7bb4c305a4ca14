"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators preserve
all input rows and columns, and a result column overwrites an input column of the same name.
Inputs may be evaluated more than once, so they must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
