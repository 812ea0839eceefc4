"""postpulse: trend and keyword analytics for social posts on Apache Spark.

Column expressions live in :mod:`postpulse.functions`, DataFrame operators in
:mod:`postpulse.operators`, readers and stores in :mod:`postpulse.sources`,
runnable jobs over a folder of tables in :mod:`postpulse.plans`, and
Structured Streaming jobs in :mod:`postpulse.streaming`.
"""
