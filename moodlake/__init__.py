"""moodlake: sentiment analytics over news and forum feeds on Apache Spark.

The package turns raw feed data (message-topic envelopes, landed search
responses, fetched post listings, storage notifications and model outputs)
into cleaned, scored and aggregated tables.  Every job is a set of
``DataFrame -> DataFrame`` transforms plus thin readers and writers, so the
same logic serves batch runs and Structured Streaming.

Sub-packages:

* ``moodlake.sources``   -- table, topic and file readers.
* ``moodlake.functions`` -- column expressions (dates, codecs, scoring, urls).
* ``moodlake.operators`` -- relational operators over the feed tables.
* ``moodlake.plans``     -- multi-step batch jobs with their sinks.
* ``moodlake.streaming`` -- Structured Streaming jobs with checkpoints.
* ``moodlake.ml``        -- tokenizing, model inference and training.
"""

__version__ = "0.1.0"
