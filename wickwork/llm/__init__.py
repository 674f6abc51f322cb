"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`. Unless documented
otherwise, null text is treated as empty, every row is a document even if it is a duplicate or has a
null ID, empty input produces empty output, and added columns overwrite those with the same name.

Code that runs inside tasks is pickled by value, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
