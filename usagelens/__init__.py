"""usagelens: mobile app-usage analytics on Spark.

Devices send usage reports: one user, one time span and a list of apps with their active
time. The library reads them from log files, topic records or parsed tables, turns them into
flat usage rows, totals active time per app, user and day over sliding, hourly and daily
windows, reshapes reports into sparse per-app rows, and writes results as change logs,
snapshots, upserted tables and archives that survive restarts.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so the same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
