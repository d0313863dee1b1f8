"""Text preprocessing for language model training: filtering, deduplication, tokenization, sharding and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, and text is never truncated. Words are delimited by ASCII whitespace and
  lines by ``\\n``.
- A null id is treated as the maximum id. Rows with the same id and text are treated as one document and
  all receive the same result.
- Other columns pass through regardless of name, unless an output column of the same name overwrites them.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
