"""skyledger: an incremental, layered booking warehouse on Spark.

Delivered booking files are loaded once each into a raw (bronze) table, split into
deduplicated passengers and airports plus appended bookings (silver), and folded into
a star schema with a daily summary (gold). Every table keeps its own change history,
so point-in-time reads, restores and copies are ordinary Spark queries.
"""
