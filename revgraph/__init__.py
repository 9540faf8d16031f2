"""revgraph: revision-history analytics for collaboratively edited wikis, on Spark.

The package turns landed wiki data (category listings, revision records,
per-editor contribution listings, a revision store and edge-list files) into
the datasets a research team builds from them: article selections by
category traversal, cleaned editor identities, revision exports, page-editor
networks, store synchronisation and line diffs.

Layout:

* ``sources``   - typed readers for landed tables, JSON responses and text files
* ``functions`` - column expressions (titles, timestamps, editor identities)
* ``operators`` - DataFrame -> DataFrame building blocks (traversal, graphs, ...)
* ``sinks``     - CSV / quoted-text / per-seed writers and the store append
* ``plans``     - whole jobs over a folder of landed tables
* ``streaming`` - Structured Streaming ingest and store sync
"""

__version__ = "0.1.0"
