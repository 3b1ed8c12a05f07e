"""Weather observations on Spark, for tables and streams.

``schema`` holds the payload and row layouts; ``functions`` the column
expressions (units, rounding, time, display text); ``operators`` the
DataFrame steps (parse and flatten, key resolution, bucketed per-station
order, fetching); ``sources`` the tables and the topic; ``plans`` the batch
jobs (ingest, reports, acquire); ``streaming`` the streaming jobs.
"""
