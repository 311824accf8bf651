"""opsgraph: cleaning, reporting and property-graph jobs for business-operations exports on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans, prunes and distributes the work. The caller owns the
SparkSession; `opsgraph.session.build_session` gives one with the recommended settings.
"""

__all__ = ["schemas", "tables", "session"]
