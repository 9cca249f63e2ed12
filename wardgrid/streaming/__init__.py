"""Incremental versions of the hourly vital statistics and the lab revision
cleaner, as Structured Streaming queries.

Each micro-batch is reduced to partial results that can be combined in any
order and is written under its batch id.  Reading combines them by the rules
of the batch jobs, so late, repeated and unordered rows count as they do there.
"""
