"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Every operator returns its input rows with result columns added, and follows these rules:

- Other columns pass through. An input column with the same name as a result column is overwritten.
- Null text is treated as an empty string, and empty input produces an empty result.
- Texts are never split. A task holds one block of about 2 MB of text, or a single longer text.
- Documents are identified by integer IDs. Duplicate rows count as one document, and each receives its result. If
  different texts share an ID, the results for that ID are applied to each text as far as they fit.
- Rows with a null ID are excluded from comparisons and returned unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
