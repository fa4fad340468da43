"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with an integer id column and a text column, and return
every input row with result columns added. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- null ids sort after all other ids;
- duplicate rows (same id and text) are all returned, with identical results;
- empty input yields empty output;
- other columns pass through, but are overwritten by a result column of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
