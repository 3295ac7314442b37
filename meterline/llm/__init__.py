"""Prepare text corpora for language model training.

Most operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``.
Extra columns may have any name. Operators that return them pass them through unchanged, except
that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
