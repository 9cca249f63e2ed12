"""Column expressions: time buckets, strict parsing, recoding and binning.

All are built from Spark SQL built-ins, so they stay inside whole-stage code
generation; none is a Python UDF.
"""
