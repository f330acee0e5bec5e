"""baize: a Spark-native toolkit for building and maintaining a dimensional warehouse.

The library normalises a flat extract into keyed operational tables, applies a change log to
those tables with modification stamps, loads a warehouse of dimensions, facts and a bridge, and
keeps it in step through re-runnable merges.  Every step is a DataFrame plan over Parquet.

Layout:

* ``functions``  column expressions (text folding, strict time parsing, date keys)
* ``operators``  table-generic operators (gap-free keys, checks, merges, change application)
* ``sources``    declared schemas, readers, writers and the snapshot store
* ``plans``      the salon warehouse composed from the operators, and its jobs
* ``streaming``  Structured Streaming drivers for ingest, change log and warehouse sync
"""

__version__ = "0.1.0"
