"""lectern: Spark-native batch, lookup and streaming jobs for a catalogue of recorded talks.

The package turns flat exports (talks, details, images, tags, recommendation
edges, accounts, notes and a request log) into a nested talk catalogue, a tag
index and a family of reports, all expressed with DataFrame operations so that
Catalyst plans them and the cluster runs them.

Layout:

* ``sources``   - reading the raw exports (Parquet, CSV) and storing documents.
* ``functions`` - column-level helpers: lenient number parsing, request-body
  validation, text normal forms.
* ``operators`` - DataFrame-to-DataFrame building blocks (catalogue assembly,
  tag postings, graph algorithms, skew-safe joins, distributed numbering).
* ``plans``     - one job per report or endpoint, each taking
  ``(spark, source_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the request-driven jobs.
"""

__version__ = "0.1.0"
