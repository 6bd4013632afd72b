"""Market prices and social-post sentiment as Spark DataFrame jobs.

The package turns landed price feeds, quote pages and post streams into typed
tables; merges, deduplicates and gap-fills minute-level price series; filters,
spell-corrects and scores posts; and computes follower-scaled sentiment per
company and minute.  Every operator takes and returns DataFrames so that jobs
compose with ``DataFrame.transform`` and run unchanged from ``local[*]`` to a
large cluster.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
