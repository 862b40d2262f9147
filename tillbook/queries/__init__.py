"""Built-in queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a temporary copy of the directory's store and return the data read back from
it. Where a query can be expressed in plain SQL, ``sql/<query>.sql`` holds the equivalent, and the
tests compare the two.
"""

from datetime import datetime

# The built-in queries use a fixed run time so that their results are reproducible.
RUN_TIME = datetime(2025, 4, 1, 8)
