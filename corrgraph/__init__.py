"""corrgraph: correlation clustering and matching of large undirected graphs on Spark.

Graphs are edge tables ``(src bigint, dst bigint)``; clusterings are assignment
tables ``(vertex bigint, cluster bigint)``, optionally keyed by extra columns
(a submission id, a seed) so that many clusterings are scored in one plan.
Every operator is a function from DataFrames to DataFrames built from Spark SQL
joins, aggregates and windows, so Catalyst plans and the JVM runs all of it.
"""

__version__ = "0.1.0"
