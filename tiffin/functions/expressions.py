"""Column expressions: text dates, clock times, text cleanup and rounding.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted day formats, tried in this order; anything else is NULL.
DAY_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
)

HMS_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c, formats=DAY_FORMATS) -> Column:
    """Text to date: the first format whose exact shape matches and whose
    fields form a real calendar day; otherwise NULL."""
    s = col(c)
    return F.coalesce(
        *[F.when(s.rlike(pattern), F.try_to_date(s, fmt)) for pattern, fmt in formats]
    )


def iso_day(c) -> Column:
    """Strict ``yyyy-MM-dd`` only."""
    return parse_day(c, DAY_FORMATS[:1])


def is_hms(c) -> Column:
    """True for ``HH:mm:ss`` text with valid fields."""
    return col(c).rlike(HMS_PATTERN)


def hms_hour(c) -> Column:
    """Hour of an ``HH:mm:ss`` text; NULL for any other shape."""
    s = col(c)
    return F.when(is_hms(s), F.substring(s, 1, 2).cast("int"))


def clock_seconds(c) -> Column:
    """Seconds since midnight of ``H:mm`` or ``HH:mm`` text, with or without ``:ss``; NULL for any other."""
    s = col(c)
    part = lambda i: F.coalesce(F.get(F.split(s, ":"), F.lit(i)).try_cast("int"), F.lit(0))
    return F.when(s.rlike(r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"), 3600 * part(0) + 60 * part(1) + part(2))


def strip_text(c) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def title_case(c) -> Column:
    """Upper-case the first letter after each non-letter, lower-case the rest.

    ``initcap`` alone only splits on spaces ('indo-CHINESE' would give
    'Indo-chinese'), so split after every non-letter first.
    """
    pieces = F.split(col(c), r"(?<=\P{L})")
    return F.when(col(c).isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )


def mean_half_up(total, count, scale: int = 2, total_type: str = "decimal(20,0)") -> Column:
    """``total / count`` rounded half-up, computed in decimals so that a value
    like 2.675 rounds up as written rather than as its binary neighbour.

    ``total_type`` must hold the total exactly; integer totals fit the default,
    which also leaves 18 decimals in the quotient before the final rounding.
    """
    t = col(total).cast(total_type)
    return F.round(F.try_divide(t, col(count)), scale).cast("double")


def pct_half_up(part, whole, scale: int = 2) -> Column:
    """``100 * part / whole`` of two counts, rounded half-up once; NULL when ``whole`` is 0.

    Whole numbers decide the last digit, so 1,608 of 15,007 is 10.71: a
    quotient cut to some decimals first could be pushed over the half.
    """
    p, w = col(part).cast("bigint"), col(whole).cast("bigint")
    steps = F.call_function("div", 2 * 100 * 10**scale * p + w, F.when(w != 0, 2 * w))
    return steps / F.lit(float(10**scale))


def safe_corr(sxy, sxx, syy) -> Column:
    """Pearson correlation from co-moments; NULL for a constant side."""
    return F.when((col(sxx) > 0) & (col(syy) > 0), col(sxy) / F.sqrt(col(sxx) * col(syy)))
