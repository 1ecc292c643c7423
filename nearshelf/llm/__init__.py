"""Text corpus preprocessing for language model training.

Documents are DataFrames with ``doc_id`` (long) and ``text`` columns. Unless an operator states otherwise:

- null text is treated as empty, and every text is processed in full;
- every input row is a separate document, even if its id is null or the row is a duplicate;
- empty input produces an empty result with the usual schema;
- operators that add columns overwrite input columns of the same name, and other operators ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
