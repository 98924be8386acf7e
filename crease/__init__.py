"""crease: ball-by-ball cricket analytics on Spark.

Every report, view and job is a lazy DataFrame function built from Spark's own
operators. Reading and writing happen only in :mod:`crease.sources` and in the
batch and streaming jobs; the reports themselves never collect, cache or change
session settings.
"""

__version__ = "0.1.0"
