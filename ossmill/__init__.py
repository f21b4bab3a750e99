"""ossmill: telecom operations analytics on Spark.

Lands operations-support data (network inventory, circuits, customers,
services, trouble tickets, alarm messages, provisioning files, device
backups) into bronze tables, refines it into silver and gold datasets and
delivers the results to outside systems. Transforms are plain
``DataFrame -> DataFrame`` functions; jobs in :mod:`ossmill.jobs` wire them to
sources and sinks.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
