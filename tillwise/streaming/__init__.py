"""Structured Streaming forms of the shop's jobs.

Each job reads its feed as a stream, keeps its progress in a checkpoint folder under
``work`` (by default a fresh folder under the session's ``spark.checkpoint.dir``),
runs until the feed is drained (``availableNow``), and returns the result as a batch
DataFrame. Calling a job again with the same ``work`` resumes where it stopped.
"""

from tillwise.streaming.jobs import (
    catalog_import_stream, checkout_stream, daily_revenue_stream, stock_stream, top_products_stream,
)

__all__ = ["catalog_import_stream", "checkout_stream", "daily_revenue_stream", "stock_stream",
           "top_products_stream"]
