"""quire: book-registration data work on Spark.

Validates submissions against a record contract, routes rejected rows with
their reasons, builds Bronze/Silver/Gold tables with deduplication, upserts and
schema enforcement, gates later stages on data-quality checks, records stage
events, and answers questions by hybrid retrieval over the catalogue, all as
DataFrame and Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
