"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and sharding.

Nothing else in the library imports this package. Operators read only the columns they specify, so inputs may
contain extra columns. Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Python helpers by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
