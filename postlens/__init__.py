"""postlens: social-post analytics on Spark.

Ingests post activity feeds (archive files or live envelope files), enriches
each post with tokens, search terms, sentiment, country and author
professions, stores them in a day-partitioned Parquet table, and answers
keyword searches with counts, timelines, top posts, top words, related words
and topic models.  Everything is expressed as DataFrame, Structured Streaming
and ``pyspark.ml`` plans.

Layout:

* ``sources``   -- readers for feeds and lookups, the posts table sink
* ``functions`` -- column expressions (tokenizer, term lists, time parsing,
  place matching)
* ``operators`` -- DataFrame-to-DataFrame transforms (enrichment, search
  filters, facets, rankings, word and topic models, sessions)
* ``plans``     -- end-to-end jobs (ingest, reports) and table-driven entry
  points ``(spark, tables_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming ingest and running views
"""

__version__ = "0.1.0"
