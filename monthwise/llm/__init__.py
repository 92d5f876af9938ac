"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame and column names, and returns the input rows with added columns.
All operators follow these rules:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Other columns pass through, unless an output column with the same name overwrites them.
* Rows with the same id and text are treated as one document and all receive the same result.
  Rows with the same id but different text are distinct documents, ordered by a hash of their text.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
