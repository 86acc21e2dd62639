"""Long-running Structured Streaming jobs.

Each micro-batch is processed by the batch operators, which run in the JVM and handle key skew. Spark's
state store holds only the state needed between batches, as one typed entry per key, so the cost of a batch
scales with its own size rather than with the size of the state.

`seq` is an integer. Unless a job documents otherwise, each key's changes must arrive in `seq` order across
batches, but may be in any order within a batch. Changes that violate this ordering are quarantined.
"""
