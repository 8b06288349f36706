"""silt: data-lake ingestion, nested-JSON flattening and reporting jobs on Apache Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
primitives, so Catalyst plans, prunes and pushes down the whole job.  Jobs that land
data take their output locations from the session (see :mod:`silt.session`).
"""

__all__ = ["session", "tables"]
