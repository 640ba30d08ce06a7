"""Structured Streaming jobs that incrementally update warehouse tables.

Late data is never dropped, so there are no watermarks and state never expires. Where state is
stored depends on its size:

* State bounded by the number of calendar periods is a streaming aggregation in Spark's state store.
* Dimension-sized state is an entity table, into which each batch upserts the entities it changes.
* Fact-sized state is an append-only changelog. Published tables either apply each batch's signed
  deltas or are recomputed for only the affected days or entities.

All jobs are idempotent: replaying a batch after a failure produces the same tables.
"""
