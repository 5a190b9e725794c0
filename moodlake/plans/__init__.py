"""Batch jobs: each reads the feed tables, runs the operators and writes its sinks."""
