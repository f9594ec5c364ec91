"""Structured Streaming jobs over the sales feed."""

from gearhouse.streaming.sales import (
    daily_sales_totals,
    ingest_sales,
    sales_stream,
    stream_daily_sales,
    stream_sales_ingest,
)

__all__ = ["daily_sales_totals", "ingest_sales", "sales_stream", "stream_daily_sales", "stream_sales_ingest"]
