"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise, an
operator preserves all input rows and columns, and any column it adds replaces an input column of
the same name. `queries` applies each operator to the tables in a corpus directory.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
