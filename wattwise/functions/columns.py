"""Scalar column helpers.

Money is kept as DECIMAL end to end.  Ratios that are rounded for a report are
computed in decimal arithmetic with enough scale that rounding half away from
zero happens once, on the exact value, and never on a binary double.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dec_ratio(num: str | Column, den: str | Column, scale: int = 2, precision: int = 20) -> Column:
    """round(num / den, scale) as DECIMAL(precision, scale); NULL when den is 0 or NULL.
    A result too large for that type is an error, not a NULL.

    The sides are cast to DECIMAL(26,4) and DECIMAL(18,4), which makes Spark
    keep twelve exact decimals in the quotient before the single rounding.
    """
    q = F.try_divide(_c(num).cast("decimal(26,4)"), _c(den).cast("decimal(18,4)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def round_money(col: str | Column, precision: int = 20, scale: int = 2) -> Column:
    """round(col, scale) half away from zero, as DECIMAL(precision, scale)."""
    return F.round(_c(col), scale).cast(f"decimal({precision},{scale})")


def pct(num: str | Column, den: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Percentage round(100 * num / den, scale), NULL on a zero or NULL base."""
    return dec_ratio(_c(num).cast("decimal(24,4)") * F.lit(100), den, scale, precision)


def double_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; NULL parts skipped, NULL when both are."""
    first, last = _c(first), _c(last)
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )


def clean_name(col: str | Column) -> Column:
    """Remove every character other than ASCII letters, digits, space, comma, period, hyphen."""
    return F.regexp_replace(_c(col), r"[^a-zA-Z0-9 ,.\-]", "")


def yes_no(cond: Column) -> Column:
    """'YES' when the condition holds, 'NO' otherwise (NULL counts as not holding)."""
    return F.when(cond, F.lit("YES")).otherwise(F.lit("NO"))


def splice(col: str | Column, start: int | Column, length: int | Column, text: str | Column) -> Column:
    """Replace ``length`` characters from 1-based ``start`` with ``text``.

    A start outside the string (below 1 or beyond its length) or a negative
    length gives NULL, as the classic STUFF function does; ``overlay`` alone
    would append instead.
    """
    s = _c(col)
    st = start if isinstance(start, Column) else F.lit(start)
    ln = length if isinstance(length, Column) else F.lit(length)
    tx = text if isinstance(text, Column) else F.lit(text)
    ok = (st >= 1) & (st <= F.length(s)) & (ln >= 0)
    return F.when(ok, F.overlay(s, tx, st, ln))


def money_text(col: str | Column) -> Column:
    """Money printed with exactly two decimals, half away from zero, no grouping."""
    return F.round(_c(col).cast("decimal(38,4)"), 2).cast("decimal(38,2)").cast("string")


def null_safe_differs(left: Iterable[Column], right: Iterable[Column], null_safe: bool = True) -> Column:
    """True when any pair differs; with null_safe a change to or from NULL counts."""
    conds = []
    for a, b in zip(left, right, strict=True):
        conds.append(~a.eqNullSafe(b) if null_safe else (a != b))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def row_fingerprint(cols: Iterable[str | Column]) -> Column:
    """A 60-bit fingerprint of a whole row, sensitive to NULL positions.

    Each field is rendered as text with its length in front (NULL has its own
    marker), so (NULL, 1) and (1, NULL) and ('a,b', 'c') and ('a', 'b,c') all
    differ.  The first 15 hex digits of the md5 are returned as a BIGINT so
    that a table checksum is an exact DECIMAL sum, independent of row order.
    """
    parts = []
    for c in cols:
        v = _c(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    text = F.concat_ws("|", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
