"""callrefinery: contract-driven cleaning of batch call records on Apache Spark.

Bronze CSV batches with drifting headers become a typed, de-duplicated silver
call table, a per-customer rollup and a data-quality report.  Every step is a
Spark DataFrame job; see README.md for the map of modules.
"""

__version__ = "0.1.0"
