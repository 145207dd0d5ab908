"""Column expressions shared by the operators; all run inside the JVM."""

from sparkmine.functions.columns import (
    WHITESPACE,
    dot,
    dot_upto,
    dot_with,
    is_valid_vector,
    sq_dist,
    sq_dist_to,
    tokens,
    uniform,
    uniform_sql,
    utc_day,
)

__all__ = [
    "WHITESPACE",
    "dot",
    "dot_upto",
    "dot_with",
    "is_valid_vector",
    "sq_dist",
    "sq_dist_to",
    "tokens",
    "uniform",
    "uniform_sql",
    "utc_day",
]
