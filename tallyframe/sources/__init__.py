"""Scans, file formats and sinks."""

from tallyframe.sources.tables import load, SCHEMAS

__all__ = ["load", "SCHEMAS"]
