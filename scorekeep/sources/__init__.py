"""Readers for the raw tables and file formats, and sinks for published reports."""

from scorekeep.sources.tables import Tables

__all__ = ["Tables"]
