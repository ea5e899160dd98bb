"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with the columns `doc_id` and `text`, and handle edge
cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- A null `doc_id` is a valid id and sorts first.
- Ids need not be unique. Per-document results have one row per input row, including duplicates.
- Empty input produces empty output.
- Other columns never affect a result. When an operator adds columns to its input, it overwrites
  any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
