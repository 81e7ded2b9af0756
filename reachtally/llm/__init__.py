"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share three conventions:

- They read only their documented columns, so other columns may have any name.
- Rows with a null id are ignored. Ids are expected to be unique, and each operator documents how
  it handles duplicates.
- Null text is treated as an empty string, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
