"""termweave: TF-IDF text indexing and ranked retrieval as Spark DataFrame jobs.

- ``termweave.functions``: column expressions (lines, terms, query words, numbers).
- ``termweave.sources``: table and file readers, export parsers, file writers and
  the versioned Parquet store under ``spark.checkpoint.dir``.
- ``termweave.operators``: DataFrame-to-DataFrame steps (counts, weights,
  scoring, top-k, sketches, near duplicates, feature vectors).
- ``termweave.plans``: end-to-end jobs, each a function of ``(spark, tables_dir)``.
- ``termweave.streaming``: Structured Streaming versions of the jobs that follow
  arriving records, requests and file changes.
"""
