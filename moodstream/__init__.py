"""moodstream: social-post sentiment and audience profiling on Spark.

The package is a library of Column expressions (``functions``), DataFrame
operators (``operators``), readers and writers (``sources``), batch jobs over a
folder of tables (``plans``) and Structured Streaming jobs (``streaming``).
Every operator works on a table; the streaming jobs run the same operators
per micro-batch.
"""

__version__ = "0.1.0"
