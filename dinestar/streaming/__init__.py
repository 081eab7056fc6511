"""Structured Streaming ingestion of staged listing files."""

from dinestar.streaming.drops import DropIngest

__all__ = ["DropIngest"]
