"""cartflow: a Spark-native ELT and analytics library for grocery-basket data.

Users place numbered orders; each order holds lines (one product each); products
sit in aisles and departments. The library lands the source extracts, stages them,
builds a star schema and a user-by-product feature table, keeps the order-line fact
current from a landing feed (in batch or as a stream), validates every layer with
declarative data-quality checks, and runs basket analytics on top.

Sub-packages:

* ``sources``   - table readers, typed CSV ingestion, sinks and the table catalog
* ``functions`` - column expressions: surrogate keys, day names, buckets
* ``operators`` - reusable DataFrame operators (joins, checks, incremental loads,
  sampling, basket mining, sketches, graph components)
* ``plans``     - the models and jobs composed from the operators
* ``streaming`` - Structured Streaming jobs over the landing feed
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
