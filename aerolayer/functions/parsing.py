"""Column functions that read numbers and dates out of feed text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Strict readers fail the job on non-NULL text that is not a
number, by the same check in every session.  Lenient readers turn such text
into NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: ColumnOrName) -> Column:
    """The empty string becomes NULL; every other value is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def _between(code: Column, low: str, high: str) -> Column:
    return code.between(ord(low), ord(high))


def _looks_numeric(text: Column) -> Column:
    """False for what a cast reads as a number though it is none here: padding, line
    breaks, names such as NaN, suffixes such as 1.5f, and hexadecimal forms."""
    first, last = F.ascii(text), F.ascii(F.right(text, F.lit(1)))
    return _between(first, "+", "9") & _between(last, ",", "9") & ~F.contains(text, F.lit("x")) & ~F.contains(text, F.lit("X"))


def number_or_null(text: Column, type_name: str, repair: Callable[[Column], Column] = lambda c: c) -> Column:
    """``text`` as a number when it is one and fits the type, else NULL.

    ``repair`` is applied to the text that is cast, once per value.
    """
    return F.when(_looks_numeric(text), repair(text).try_cast(type_name))


def _or_fail(value: Column, text: Column, type_name: str, what: str) -> Column:
    """``value``, or a failed job where it is NULL although ``text`` is not.

    The text is looked at again only where there is no value.
    """
    failure = F.raise_error(F.concat(F.lit(f"{what}: not a valid {type_name}: '"), text.cast("string"), F.lit("'")))
    return F.coalesce(value, F.when(text.isNotNull(), failure.cast(type_name)))


def strictly(text: Column, type_name: str, what: str) -> Column:
    """``text`` as a number; any other non-NULL text, the empty one too, fails the job."""
    return _or_fail(number_or_null(text, type_name), text, type_name, what)


def _name(c: ColumnOrName) -> str:
    return c if isinstance(c, str) else "value"


def decimal_comma_to_double(c: ColumnOrName, name: str | None = None) -> Column:
    """Read a number written with a decimal comma or dot; other text raises."""
    text = _col(c)  # a second comma becomes a second dot, which is no number either
    value = number_or_null(text, "double", lambda t: F.replace(t, F.lit(","), F.lit(".")))
    return _or_fail(value, text, "double", name or _name(c))


def decimal_comma_to_truncated_int(c: ColumnOrName, name: str | None = None) -> Column:
    """Read a decimal-comma number and truncate it toward zero ('2,9' -> 2)."""
    value = decimal_comma_to_double(c, name)
    return _or_fail(value.try_cast("int"), value, "int", name or _name(c))


def strict_int(c: ColumnOrName, name: str | None = None) -> Column:
    """Whole-number text to int; text that is not a whole number raises."""
    return strictly(_col(c), "int", name or _name(c))


def strict_double(c: ColumnOrName, name: str | None = None) -> Column:
    """Dot-decimal text to double; text that is not a number raises."""
    return strictly(_col(c), "double", name or _name(c))


def lenient_int(c: ColumnOrName) -> Column:
    """Whole-number text to int; anything else becomes NULL ('n/d' -> NULL)."""
    return _col(c).try_cast("int")


def lenient_double(c: ColumnOrName) -> Column:
    """Dot-decimal text to double with no comma repair ('12,5' -> NULL)."""
    return number_or_null(_col(c), "double")


def iso_date_or_null(c: ColumnOrName) -> Column:
    """A date when the text is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    text = _col(c)
    dashes = (F.substr(text, F.lit(5), F.lit(1)) == "-") & (F.substr(text, F.lit(8), F.lit(1)) == "-")
    ends = _between(F.ascii(text), "0", "9") & _between(F.ascii(F.right(text, F.lit(1))), "0", "9")
    return F.when((F.char_length(text) == 10) & dashes & ends, text.try_cast("date"))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, empty or all-space text (a tab is content)."""
    text = _col(c)
    return text.isNull() | (F.trim(text) == F.lit(""))


def joined_label(left: ColumnOrName, right: ColumnOrName, separator: str = " -> ") -> Column:
    """``left + separator + right``; NULL when either side is NULL."""
    return F.concat(_col(left), F.lit(separator), _col(right))
