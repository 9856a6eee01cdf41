"""tierline: a retail lakehouse on stock Apache Spark.

Raw customer, product and order extracts are cleansed into validated silver
tables and summarised into gold marts (customer value and churn, daily sales,
product performance). Around that pipeline sit reusable DataFrame operators for
data-quality rules, guarded and schema-checked appends, versioned change tables
(snapshots, diffs, restores, change feeds), file-layout audits and streaming
refreshes.  Every operator is a function from DataFrames to DataFrames, so
Catalyst sees whole plans and can prune, push down and pick join strategies.
"""

__all__ = ["session"]
