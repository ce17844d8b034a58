"""Operators that turn a text corpus into training data for language models.

The input is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise,
each row is a separate document, even if its id is null or duplicated. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Any other columns, regardless
of name, are ignored by reporting operators and preserved by filtering operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
