"""Streaming jobs that incrementally update stored tables as entries, sheets and tasks arrive.

Late rows are never dropped, so there are no watermarks and a stream's state is as large as its
result. The stored table therefore serves as the state. This also keeps the queries stateless from
Spark's point of view, which is required for skew join handling within a micro-batch. Only the small
hourly monitor, which has no joins, uses Spark's state store.

State and catalog data used for lookups are bucketed by lookup key. Each micro-batch reads only the
buckets that contain its keys, so its cost does not grow with the stream's history.
"""
