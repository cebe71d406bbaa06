"""Traffic metering for CDN access logs and bandwidth samples on Spark.

Batch jobs and Structured Streaming share the same DataFrame operators:
``operators`` (parse, bill, aggregate), ``sources`` (topic envelopes and the
offset table), ``sinks`` (exactly-once traffic store, archives, dead-letter
and JSON sinks), ``streaming`` (micro-batch runners) and ``plans`` (named
jobs over a folder of landed tables).
"""
