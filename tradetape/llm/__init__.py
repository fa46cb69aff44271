"""Operators that turn a crawl or a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite any existing columns with the same names and preserve the rest.
"""

import sys

from pyspark import cloudpickle

from tradetape import errors

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
