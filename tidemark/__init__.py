"""tidemark: rerunnable, date-partitioned snapshot loads on Spark.

Scan and scope an input table, stamp a batch with its execution date, hold
it to a declared schema, register and evolve the target table, replace only
the partitions the batch covers, compare tables without collecting them, and
keep each run's metrics and parameters in a queryable run table.
"""

__version__ = "0.1.0"
