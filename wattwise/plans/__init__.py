"""Business jobs built from the operators.

Every job function named ``run_*`` takes ``(spark, root)`` where ``root`` is
the folder holding the warehouse tables as ``<name>.parquet``; the other
functions take and return DataFrames so they compose and test in isolation.
"""
