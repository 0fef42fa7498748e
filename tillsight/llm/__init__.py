"""Corpus preparation for language model training: archive processing, filtering, deduplication, mixing, tokenization.

Document operators require ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Other columns are passed through or ignored. Output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
