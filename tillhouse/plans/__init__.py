"""The batch jobs of the warehouse.

Each module holds functions over DataFrames or a warehouse, followed by its named queries. A named query
takes ``(spark, data_dir)``, runs the job on the tables in that folder or warehouse and returns the result.
It changes none of them: whatever it has to store goes to a fresh warehouse in the session's scratch space.
"""
