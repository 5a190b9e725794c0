"""Structured Streaming jobs over the feed tables read as file streams.

Every job keeps its progress in a checkpoint folder below the shared folder,
so a restart resumes where the last committed micro-batch ended.  Sinks
written from ``foreachBatch`` write each micro-batch into a folder named by
its batch id with overwrite, so a replayed batch replaces its own output and
nothing lands twice.  ``availableNow`` drains what is there and stops; a
processing-time trigger keeps polling.
"""
