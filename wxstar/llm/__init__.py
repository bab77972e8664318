"""Operators that prepare text and vectors for training language models.

Their functions travel to Spark's Python workers by value, so executors need
no installed copy of this package.
"""

import sys

from wxstar.session import ship_by_value

ship_by_value(sys.modules[__name__])
