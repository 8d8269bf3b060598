"""habitlake: habit check-in analytics on Spark.

Chat check-in messages are landed as raw JSON, interpreted into one value per
user, local day and habit, merged idempotently into a daily fact table, rolled
up into month-to-date and month-close marts, and rendered into one HTML report
per user and month. Every step is a DataFrame transformation, so the same code
runs in batch jobs, in Structured Streaming micro-batches and on any cluster size.
"""

__all__ = ["config", "functions", "sources", "operators", "plans", "streaming"]
