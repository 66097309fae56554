"""Structured Streaming jobs that update tables incrementally.

No job drops late data, and results are independent of arrival order and batch size. State that grows with the
number of comments is therefore kept in stored tables; only small aggregates use Spark's state store.

Each job is a class with a root directory for its tables and checkpoint. `start` takes the input stream and returns
the running query, `apply` processes one micro-batch and is safe to replay, and `read` returns the current table.
"""
