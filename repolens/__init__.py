"""repolens: Spark jobs for source-code activity analytics.

The library turns nested repository, language and commit extracts into
framed Avro topic messages, flattens those messages with Structured
Streaming into landed tables, and answers analytical questions over both
the extracts and the topics. Every job is a DataFrame plan: work is
partitioned and shuffled by Spark, never gathered on the driver.
"""

__all__ = ["session", "schemas"]
