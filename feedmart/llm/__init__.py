"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A documents table has an integer ``doc_id`` and a ``text``
column. Extra columns with any name are allowed; columns added by an operator overwrite input
columns of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
