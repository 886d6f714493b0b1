"""Text corpus preprocessing for language model training.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text`, treats null
text as empty, never truncates long text, and returns one row per input row (none for an empty
input). Extra columns never affect an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need the numeric libraries installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
