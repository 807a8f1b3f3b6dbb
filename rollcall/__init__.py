"""rollcall: presence analytics on Spark.

From a landed feed of login and logout frames and a landed history of profile
lookups, rollcall works out who is online, keeps the character, outfit and
membership caches, and reports online counts per outfit, faction and server as
DataFrames, time series or text exposition. The same DataFrame operators run
in batch and under Structured Streaming.

Layout:
  sources/    readers with explicit schemas, state-table store, text sink
  functions/  column expressions: strict JSON typing, strict integers, labels
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs and reports that read a folder of tables
  streaming/  checkpointed streaming forms of the presence and tracker jobs
"""

__all__ = ["session"]
