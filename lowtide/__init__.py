"""Price indicators, dip screening and portfolio tracking on Apache Spark.

``functions``  column expressions
``sources``    readers, parsers and the output store
``operators``  DataFrame transformations
``plans``      batch jobs over a directory of input tables
``streaming``  incremental jobs over the same directory
"""
