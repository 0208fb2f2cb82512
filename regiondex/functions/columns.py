"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; ANSI-safe ``try_*`` forms turn bad text into nulls instead of
failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiondex.constants import MONTH_NAMES
from regiondex.schemas import JOBS

# Leading or trailing white space of any kind (tabs and line breaks too).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space, including tabs that ``trim`` keeps."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_label(col: Column, remove: str | None = None) -> Column:
    """Non-breaking spaces to spaces, an optional literal removed, then trimmed."""
    out = F.translate(col, " ", " ")
    if remove:
        out = F.replace(out, F.lit(remove), F.lit(""))
    return strip_space(out)


def parse_thousands_text(col: Column) -> Column:
    """A feed value in thousands ("1,200.5") to decimal(20,6), null when unreadable.

    Commas go; the cast itself ignores surrounding white space. decimal(20,6)
    holds every value whose units fit the output type.
    """
    return F.replace(col, F.lit(","), F.lit("")).try_cast("decimal(20,6)")


def thousands_to_units(thousands: Column) -> Column:
    """Thousands to exact units: 1200.5 gives 1200500.000."""
    return (thousands * F.lit(1000)).cast(JOBS)


def parse_thousands(col: Column) -> Column:
    """A feed value in thousands ("1,200.5") to exact units (1200500)."""
    return thousands_to_units(parse_thousands_text(col))


# Numeric casts ignore surrounding white space themselves, so the parsers
# below need no trimming step.

def parse_long(col: Column) -> Column:
    """Whole-number text to bigint; empty, "N/A" or other text gives null."""
    return col.try_cast("bigint")


def parse_double(col: Column) -> Column:
    """Numeric text to double; other text, such as "NaN", "Infinity" or "5.1d", gives null."""
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return F.when(col.rlike(number), col.try_cast("double"))


def parse_int(col: Column) -> Column:
    return col.try_cast("int")


def month_number(name: Column) -> Column:
    """English month name to 1..12, null when it is not a month name."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), strip_space(name))
    return F.when(position > 0, position.cast("int"))


def month_start(year: Column, month: Column) -> Column:
    """First day of a month from an int year and month, null when out of range."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def month_from_name(year_text: Column, month_name: Column) -> Column:
    """Date of the month named by a year text and an English month name."""
    return month_start(parse_int(year_text), month_number(month_name))


# A month and a year, or any other text; the year 0000 doesn't count.
_NUMERIC_MONTH = r"^(?:\s*(\d{1,2})/((?!0000)\d{4})\s*$[\s\S]*|[\s\S]*)"


def month_from_numeric(text: Column) -> Column:
    """"2/2020" or "02/2020" to 2020-02-01; anything else gives null.

    The text is matched once and turned into "2020-2", which casts to the month's first
    day; other text becomes "-", which isn't a date.
    """
    return F.regexp_replace(text, _NUMERIC_MONTH, "$2-$1").try_cast("date")


def pct_of(numerator: Column, base: Column) -> Column:
    """``numerator / base * 100`` as a double, null unless base > 0."""
    return F.when(base > 0, numerator.cast("double") / base.cast("double") * F.lit(100.0))


def index_to(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100`` as a double, null unless base > 0."""
    return F.when(base > 0, (value.cast("double") / base.cast("double") - F.lit(1.0)) * F.lit(100.0))


def as_jobs(col: Column) -> Column:
    """Cast a job count (sum or difference of counts) back to decimal(20,3)."""
    return col.cast(JOBS)


def month_label(date: Column) -> Column:
    """"May 2026" for a date."""
    return F.date_format(date, "MMMM yyyy")


def grouped_integer(value: Column) -> Column:
    """Round half to even to an integer and group thousands: "1,234,500"."""
    return F.format_number(F.bround(value.cast("decimal(38,3)"), 0), 0)


def signed_integer(value: Column) -> Column:
    """As ``grouped_integer`` with "+" on values >= 0 and "-" on negatives.

    The sign is the value's own, so -0.4 reads "-0" as a signed format would.
    """
    rounded = F.bround(value.cast("decimal(38,3)"), 0)
    sign = F.when(value >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.when(value.isNotNull(), F.concat(sign, F.format_number(F.abs(rounded), 0)))


def signed_percent(value: Column) -> Column:
    """One decimal, half to even, leading sign and trailing "%"; null gives "n/a"."""
    sign = F.when(value >= 0, F.lit("+")).otherwise(F.lit("-"))
    text = F.concat(sign, F.format_number(F.abs(value), 1), F.lit("%"))
    return F.when(value.isNull(), F.lit("n/a")).otherwise(text)


def change_label(value: Column, style: str = "compact") -> Column:
    """A short K/M label of a job change in one of four styles.

    "compact": half-even rounding, one decimal for M (2,500 gives 2K, 1,250,000
    gives 1.2M). "truncate": thousands cut toward zero (2,500 gives 2K, -1,900
    gives -1K). "rounded": round to whole jobs first, then to thousands.
    "level": always whole thousands ("3k") below a million, else whole "M".
    """
    if style == "compact":
        return compact_label(value)
    v = value.cast("decimal(20,3)")
    mag = F.abs(v)
    if style == "truncate":
        thousands = F.when(v < 0, F.ceil(v / F.lit(1000))).otherwise(F.floor(v / F.lit(1000)))
        return (F.when(mag >= 1_000, F.concat(thousands.cast("string"), F.lit("K")))
                .otherwise(F.bround(v, 0).cast("decimal(38,0)").cast("string")))
    if style == "rounded":
        whole = F.bround(v, 0)
        return (F.when(F.abs(whole) >= 1_000,
                       F.concat(F.bround(whole / F.lit(1000), 0).cast("decimal(38,0)").cast("string"), F.lit("K")))
                .otherwise(whole.cast("decimal(38,0)").cast("string")))
    if style == "level":
        return (F.when(mag >= 1_000_000,
                       F.concat(F.bround(v / F.lit(1_000_000), 0).cast("decimal(38,0)").cast("string"), F.lit("M")))
                .otherwise(F.concat(F.bround(v / F.lit(1000), 0).cast("decimal(38,0)").cast("string"), F.lit("k"))))
    raise ValueError(f"unknown label style {style!r}")


def compact_label(value: Column) -> Column:
    """K/M label: 1.2M, 2K, -2K, 840 (half-even rounding, no plus sign)."""
    v = value.cast("decimal(20,3)")
    mag = F.abs(v)
    millions = F.bround(v / F.lit(1_000_000), 1)
    thousands = F.bround(v / F.lit(1_000), 0)
    units = F.bround(v, 0)
    return (F.when(mag >= 1_000_000, F.concat(millions.cast("decimal(38,1)").cast("string"), F.lit("M")))
            .when(mag >= 1_000, F.concat(thousands.cast("decimal(38,0)").cast("string"), F.lit("K")))
            .otherwise(units.cast("decimal(38,0)").cast("string")))


def direction(value: Column) -> Column:
    """"gain" when value >= 0, else "loss"."""
    return F.when(value >= 0, F.lit("gain")).when(value < 0, F.lit("loss"))
