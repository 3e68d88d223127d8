"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Unless documented otherwise, they handle edge cases as
follows:

- Null text is treated as an empty string. Text is never truncated, whatever its length.
- Ids are integers and need not be unique. Null ids sort last.
- Duplicate rows get no special handling.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
