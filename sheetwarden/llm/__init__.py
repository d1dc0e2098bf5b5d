"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with `doc_id` and `text` columns, plus `lang` or
`source` where documented. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
