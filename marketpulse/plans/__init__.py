"""End-to-end jobs: each reads the landed tables below a root folder.

Every job is a function ``job(spark, root, ...) -> DataFrame``.  Jobs that
write (series, stores, logs, lakes) write to a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) unless given one, and
return the data read back from what they wrote.
"""
