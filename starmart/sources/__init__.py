"""Readers for raw inputs, seeds and external sinks."""

from starmart.sources.raw import RawTables

__all__ = ["RawTables"]
