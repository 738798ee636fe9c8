"""logtide: turn tagged web-traffic logs into analysis-ready tables with Spark.

A transaction in these logs is spread over several ``key<TAB>tag<TAB>payload``
lines.  The package reassembles each transaction, extracts its request,
header, cookie, connection and form attributes into one wide row of strings,
and builds reports, graph jobs and streaming jobs on top of that table.

Sub-packages:

* ``functions`` -- column expressions (tokenising, decoding, trimming).
* ``sources``   -- declared-schema readers and the text-log scan and sink.
* ``operators`` -- DataFrame-to-DataFrame steps of the log job.
* ``plans``     -- whole jobs and reports over the traffic tables.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
