"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Other columns pass through unchanged, unless they share a name with an output column, which overwrites them.
- Operators that compare documents treat rows with the same id as parts of one document. Rows with a null
  id are excluded from comparison and returned unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
