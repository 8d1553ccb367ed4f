"""Text preprocessing for language model training: filtering, deduplication, formatting and tokenization.

Nothing else in kilotrace imports this subpackage. Functions that run inside tasks are pickled by value,
so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
