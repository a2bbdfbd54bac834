"""deskpulse: booking and occupancy analytics for coworking spaces, on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with reads and
writes kept at the edges:

* ``sources``   - declared schemas, readers for the raw tables and landed files,
                  and the writers for bronze, silver, gold, exports and serving.
* ``functions`` - column expressions: exact money arithmetic, ISO-8601 parsing,
                  "last copy per key" selection, event measures.
* ``operators`` - the data work: cleaning, quality rules, client features,
                  the revenue fact and its metrics, event decoding, occupancy
                  windows, visits, lineage and history.
* ``streaming`` - Structured Streaming jobs over the event topic.
* ``plans``     - named jobs that read a folder of tables and compose the
                  operators into one result each.
"""

__version__ = "0.1.0"
