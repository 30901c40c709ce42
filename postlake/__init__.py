"""postlake: a hashtag post lake on Spark.

Searches a post archive by hashtag, language and date; lands search results
as JSON Lines; ingests landed lines into an append-only bronze table with a
run log; de-duplicates bronze into partitioned silver with a daily engagement
table; publishes a star schema (date, user and client dimensions around a
post fact); and reports on tags, posts, authors and hashtags.

Packages:

* ``postlake.functions`` - scalar Column functions.
* ``postlake.sources`` - Parquet and JSON Lines scans and sinks, lake folders.
* ``postlake.operators`` - DataFrame operators.
* ``postlake.plans`` - jobs and named reports over a lake folder.
* ``postlake.streaming`` - Structured Streaming ingest and aggregates.
"""

__version__ = "0.1.0"
