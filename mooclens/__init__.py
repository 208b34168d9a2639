"""mooclens: PySpark analytics for an online-course catalogue and its crawled pages.

The library is a set of DataFrame-to-DataFrame functions:

* ``mooclens.functions``  column expressions (business days, text filters, hashing)
* ``mooclens.operators``  growth reports, snapshot hygiene, token pipelines,
  term features, topic models and sketches
* ``mooclens.sources``    readers and writers (collections, JDBC, word lists, report sinks)
* ``mooclens.plans``      end-to-end jobs over a folder of tables
* ``mooclens.streaming``  Structured Streaming versions of the snapshot and page jobs
"""

__version__ = "0.1.0"
