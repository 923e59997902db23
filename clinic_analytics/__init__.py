"""Analytics for hospital operations data on Apache Spark.

Reports over appointments, billing and consultation notes, whole-table
integrity audits, loaders and exporters, streaming ingestion and a
distributed generator of test data.  See ``clinic_analytics.jobs`` for the
runnable entry points.
"""

__version__ = "0.1.0"
