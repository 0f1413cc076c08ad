"""Corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless its
own docstring says otherwise:

- It returns one row per input row, including duplicate rows. Empty input produces empty output.
- Null text is treated as an empty string, and long texts are never truncated.
- A null ``doc_id`` is passed through and sorts last where order matters.
- Unused columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
