"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import STATEMENT_FILES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statement_type_of(source_file: Column | str) -> Column:
    """Statement type implied by a raw file name; NULL for an unknown file."""
    source_file = _col(source_file)
    expr = None
    for name, kind in STATEMENT_FILES.items():
        expr = F.when(source_file == name, kind) if expr is None else expr.when(source_file == name, kind)
    return expr


def strict_date(text: Column | str) -> Column:
    """The date written exactly as ``yyyy-MM-dd``, else NULL.

    A time suffix, another field order or an impossible day (2023-02-30)
    gives NULL.
    """
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def is_missing_value(value: Column | str) -> Column:
    """True for a NULL or NaN amount: the cells the fact load drops."""
    value = _col(value)
    return value.isNull() | F.isnan(value)


def is_infinite(value: Column | str) -> Column:
    """True for +Infinity or -Infinity."""
    value = _col(value)
    return value.isin(float("inf"), float("-inf"))


def normalize_label(label: Column | str) -> Column:
    """Fold white-space runs (no-break space included) to one space, trim, lower-case."""
    label = _col(label)
    return F.lower(F.trim(F.regexp_replace(label, r"[\s\u00a0]+", " ")))


def year_start(period: Column | str) -> Column:
    """1 January of the period's year, as a DATE."""
    return F.trunc(_col(period), "year")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when a side is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def trillions_label(amount: Column | str) -> Column:
    """Label an amount in trillions: ``1,500 T``, ``-0 T``; exactly zero is ``0``.

    The amount is divided by 10^12 and rounded half away from zero before
    formatting; the sign is taken from the unrounded amount.
    """
    amount = _col(amount)
    # Round the amount itself to whole trillions (exact decimal rounding), then
    # divide: dividing first would round the quotient to six places before the
    # whole-number rounding and turn 1.4999999... into 2.
    whole = F.round(F.abs(amount).cast("decimal(38,6)"), -12)
    scaled = (whole / F.lit(10**12).cast("decimal(13,0)")).cast("decimal(38,0)")
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNull(), F.lit(None).cast("string")).when(amount == 0, F.lit("0")).otherwise(
        F.concat(sign, F.format_number(scaled, 0), F.lit(" T"))
    )


def percent_label(fraction: Column | str) -> Column:
    """A fraction as a percent with one decimal, e.g. ``-600.0%``; NULL stays NULL."""
    fraction = _col(fraction)
    return F.when(fraction.isNotNull(), F.format_string("%.1f%%", F.round(fraction * 100, 1)))
