"""threadweave: co-comment graph analytics and post recommendations on Apache Spark.

The library turns a discussion archive (comments and the posts they belong to)
and a live comment topic into:

* user -> post and post -> user indexes,
* a weighted co-comment graph (two users are linked by the number of distinct
  posts both commented on), kept current by a Structured Streaming job,
* per-user post recommendations drawn from each user's closest fellows,
* two-hop ego graphs, connected components and distinct-user counts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst and adaptive execution choose the physical plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
