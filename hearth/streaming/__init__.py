"""Structured Streaming jobs."""

from hearth.streaming.month_end import current_month_end, run_month_end_stream

__all__ = ["current_month_end", "run_month_end_stream"]
