"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and needs no Python at run time. None of
them knows about films: they work on any text field, flag, list or period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that a tab-separated catalog export uses for a missing value in the
# title table: the empty field, the text NA, the two characters backslash-N and
# a single space.
TITLE_NULL_TOKENS = ("", "NA", "\\N", " ")

# Tokens read as missing in the other catalog tables, after trimming.
PLAIN_NULL_TOKENS = ("", "NA")

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_WHITE_SPACE = " \t\n\x0b\f\r"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens=TITLE_NULL_TOKENS) -> Column:
    """The field, or NULL when it equals one of ``tokens`` exactly."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def trim_space(c: str | Column) -> Column:
    """The field without surrounding white space."""
    return F.btrim(col_of(c), F.lit(_WHITE_SPACE))


def trimmed_field(c: str | Column, tokens=PLAIN_NULL_TOKENS) -> Column:
    """Trim surrounding white space, then read ``tokens`` as NULL."""
    t = trim_space(c)
    return F.when(~t.isin(*tokens), t)


def strict_int(c: str | Column) -> Column:
    """Text of an optional sign and digits as an int; any other text is NULL."""
    c = col_of(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def lenient_int(c: str | Column) -> Column:
    """Text to int: digits give their value, a decimal truncates toward zero,
    anything else (such as ``\\N``) is NULL."""
    c = col_of(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double").try_cast("int"))


def decimal_number(c: str | Column) -> Column:
    """Text of a plain decimal number as a double, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def whole_number(c: str | Column) -> Column:
    """A numeric value truncated toward zero to int; NULL stays NULL."""
    return col_of(c).cast("double").try_cast("int")


def yes_flag(c: str | Column) -> Column:
    """``Yes`` is true, NULL is false and any other text is NULL."""
    c = col_of(c)
    return F.when(c == "Yes", F.lit(True)).when(c.isNull(), F.lit(False))


def utc_date(c: str | Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(c).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def round_half_even(c: Column) -> Column:
    """Round to a whole number, ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(c, 0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in floating point; NULL for a zero divisor or NULL operand."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def strict_max(c: str | Column) -> Column:
    """Aggregate max that is NULL when any input is NULL."""
    c = col_of(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))


def title_url(prefix: str, c: str | Column, null_text: str | None = "NA") -> Column:
    """Prefix and id pasted together; a NULL id is pasted as ``null_text``,
    or gives NULL when ``null_text`` is None."""
    c = col_of(c)
    if null_text is not None:
        c = F.coalesce(c, F.lit(null_text))
    return F.concat(F.lit(prefix), c)


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Split a list on ``sep`` without trimming; one trailing empty piece is
    dropped and a NULL list stays NULL."""
    c = col_of(c)
    return F.split(F.regexp_replace(c, "(?s)" + _escape(sep) + "$", ""), _escape(sep), -1)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def as_date_literal(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def spread_date(start: Column, step: Column, days: Column, length: Column,
                rounding: str = "half_even", single_item: str = "null") -> Column:
    """Date of item ``step`` when items 1..``length`` are spread evenly over
    ``days`` days from ``start``: start + rhe((step - 1) * days / (length - 1)).

    The product is formed before dividing and the offset rounded before it is
    added. A zero divisor gives NULL unless ``single_item="start"``.
    """
    ratio = safe_ratio((step.cast("double") - 1) * days, length - 1)
    offset = round_half_even(ratio) if rounding == "half_even" else F.floor(ratio)
    out = F.date_add(start, offset.try_cast("int"))
    if single_item == "start":
        out = F.when(length == 1, start).otherwise(out)
    return out


def interpolate_year(start_year: Column, end_year: Column, part: Column,
                     parts: Column, as_of_year: Column) -> Column:
    """Year of ``part`` among ``parts`` spread over a run of years.

    The start year when the run starts and ends in one year or has one part;
    otherwise start + rhe((part - 1) * ((end, else as_of_year) - start) / (parts - 1)).
    """
    span = F.coalesce(end_year, as_of_year) - start_year
    step = round_half_even(safe_ratio((part.cast("double") - 1) * span, parts - 1))
    interpolated = (start_year + step).try_cast("int")
    return (F.when(start_year == end_year, start_year)
            .when(parts == 1, start_year)
            .otherwise(interpolated))


def per_item_runtime(title_id: Column, title_type: Column, runtime: Column, items: Column,
                     exempt_ids=("tt0397150",), divided_types=("tvMiniSeries",)) -> Column:
    """Runtime per item: a total over several items is divided by their count.

    ``exempt_ids`` keep their runtime as given; a type outside
    ``divided_types`` (or NULL) keeps it too.
    """
    divided = round_half_even(safe_ratio(runtime, items)).try_cast("int")
    return (F.when(title_id.isin(*exempt_ids), runtime)
            .when(title_type.isin(*divided_types), divided)
            .otherwise(runtime))
