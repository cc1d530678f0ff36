"""Text corpus preprocessing for language model training: extract, filter, deduplicate, encode, batch, shard.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces a result, including duplicates and rows with null ids, and empty input gives empty output;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
