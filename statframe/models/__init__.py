"""Linear models.

Every pass over the data is a Spark aggregation or projection. The client collects only a matrix
whose size depends on the number of terms, never on the number of rows or groups.
"""
