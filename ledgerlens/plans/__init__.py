"""Jobs: each reads a dataset folder, runs operators and returns a DataFrame.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
input tables as ``<name>.parquet``.  Jobs that store a table write it as a
new snapshot under the session's warehouse folder and return the stored
table.
"""
