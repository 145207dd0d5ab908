"""Readers that turn the raw tables into validated inputs, plus text sinks.

Each ``parse_*`` returns a :class:`Parsed` pair: the clean rows and a
quarantine of rejected rows with a ``reason`` column.
"""

from sparkmine.sources.tables import Parsed, read_table

__all__ = ["Parsed", "read_table"]
