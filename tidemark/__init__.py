"""tidemark: ingest, validate, store and monitor user-profile records on Spark.

The library is a set of DataFrame-to-DataFrame operators (``tidemark.operators``),
readers and writers (``tidemark.sources``), column helpers (``tidemark.functions``),
end-to-end jobs that read tables by path (``tidemark.plans``) and Structured
Streaming jobs (``tidemark.streaming``).
"""

__version__ = "0.1.0"
