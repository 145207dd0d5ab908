"""Column-level building blocks.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: space, tab, LF, CR, FF and VT.
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]+"

_TWO_POW_53 = float(2**53)


def tokens(line: Column | str) -> Column:
    """Non-empty white-space-separated tokens of a string column, in order.

    A null line gives null; callers treat that like an empty list.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(col, WHITESPACE), lambda t: t != F.lit(""))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sq_dist(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


# Terms up to which array arithmetic is written out element by element.  Plain
# element access and arithmetic compile into whole-stage generated code, while
# Spark's higher-order functions (transform, zip_with, aggregate) are evaluated
# by an interpreter per element.  Beyond this size the generated method grows
# past what the JVM compiles well, so wide models use the array functions.
UNROLL_MAX_TERMS = 256


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_vector(col: Column | str, width: int) -> Column:
    """True when the array is non-null, has ``width`` entries, all non-null and finite."""
    c = _col(col)
    if width <= UNROLL_MAX_TERMS:
        finite = F.lit(True)
        for j in range(width):
            x = F.get(c, j)
            finite = finite & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    else:
        finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(c.isNotNull() & (F.size(c) == width) & finite, F.lit(False))


class Constants:
    """Model numbers (weights, centroids) made available to per-row expressions.

    The numbers travel as one array literal, which generated code holds by
    reference, and are read through an index that the optimizer cannot fold.
    So a driver loop that changes the numbers every iteration reuses the same
    compiled code instead of compiling new code with the numbers inlined.
    """

    def __init__(self, values: list[float], anchor: Column | str):
        self._array = F.array(*[F.lit(float(v)) for v in values])
        self._zero = F.size(_col(anchor)) * F.lit(0)

    def __getitem__(self, i: int) -> Column:
        return F.get(self._array, self._zero + F.lit(int(i)))


def dot_with(col: Column | str, coeffs: list[float]) -> Column:
    """Dot product of an array column with constant coefficients, written out term by term."""
    c = _col(col)
    if len(coeffs) > UNROLL_MAX_TERMS:
        return dot(c, F.array(*[F.lit(float(v)) for v in coeffs]))
    w = Constants(coeffs, c)
    total = F.lit(0.0)
    for j in range(len(coeffs)):
        total = total + F.get(c, j) * w[j]
    return total


def sq_dist_to(col: Column | str, center: list[float], constants: "Constants | None" = None, offset: int = 0) -> Column:
    """Squared Euclidean distance from an array column to a constant point, term by term.

    ``constants``/``offset`` let several points share one :class:`Constants` array.
    """
    c = _col(col)
    if len(center) > UNROLL_MAX_TERMS:
        return sq_dist(c, F.array(*[F.lit(float(v)) for v in center]))
    if constants is None:
        constants, offset = Constants(center, c), 0
    total = F.lit(0.0)
    for j in range(len(center)):
        diff = F.get(c, j) - constants[offset + j]
        total = total + diff * diff
    return total


def dot_upto(a: Column | str, b: Column | str, width: int) -> Column:
    """Dot product of two array columns of length at most ``width``; missing entries count 0."""
    a, b = _col(a), _col(b)
    if width > UNROLL_MAX_TERMS:
        both = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
        return F.aggregate(both, F.lit(0.0), lambda acc, v: acc + v)
    total = F.lit(0.0)
    for j in range(width):
        total = total + F.coalesce(F.get(a, j) * F.get(b, j), F.lit(0.0))
    return total


def uniform(seed: int, *keys: Column | str) -> Column:
    """A reproducible draw from [0, 1) keyed by ``seed`` and the given columns.

    The value depends only on the seed and the key values, never on how the
    data is partitioned or ordered, so reruns and retried tasks repeat it.
    It takes the top 53 bits of Spark's 64-bit xxhash.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_sql(seed: int, *keys: str) -> str:
    """The draw of :func:`uniform` as SQL text, for plans with very many draws."""
    return f"(shiftrightunsigned(xxhash64({int(seed)}, {', '.join(keys)}), 11) / {float(_TWO_POW_53)!r}D)"


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
