"""Column expressions for cleaning and labelling raw warehouse inputs.

Every function here returns a ``Column`` built from built-in Spark SQL
expressions, so it runs inside whole-stage code generation on the
executors.  Nothing here triggers a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that exports use to mean "no value"; compared exactly,
# case and spaces included.
NULL_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Pandas' nanosecond timestamps cover this range; dates outside it (such as
# the 9999-01-01 open-end sentinel) are treated as unknown.
VALID_DATE_RANGE = ("1677-09-22", "2262-04-11")

# yyyy-MM-dd then T or space, HH:mm:ss and an optional fraction, captured
# whole; an optional +hh:mm / -hh:mm offset after it is dropped, never applied.
_LOCAL_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:[+-]\d{2}:\d{2})?$"
# A calendar date, captured, optionally followed by T, a time and an offset.
_LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})(?:T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:[+-]\d{2}:\d{2})?)?$"
_PLAIN_DATE = r"^(\d{4}-\d{2}-\d{2})$"
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Plan-type rules: lower-cased substring keywords, tested in this order;
# the first rule with a matching keyword names the plan type.
PLAN_TYPE_RULES = (
    (("one-time", "onetime", "once", "single"), "One-time"),
    (("month", "monthly", "subscription", "subs"), "Subscription (Monthly)"),
    (("year", "annual", "yearly"), "Subscription (Annual)"),
)
PLAN_TYPE_OTHER = "Other/Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null when it is exactly one of ``tokens``."""
    c = _col(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def local_timestamp(c: Column | str) -> Column:
    """Parse text to a ``timestamp_ntz`` as written on the local clock.

    The offset, if any, is dropped, so the result does not depend on the
    session time zone.  Anything else, including impossible values, is null:
    a text that does not match extracts as empty, which does not cast.
    """
    return F.regexp_extract(_col(c), _LOCAL_TIMESTAMP, 1).try_cast("timestamp_ntz")


def local_date(c: Column | str, valid_range: tuple[str, str] = VALID_DATE_RANGE) -> Column:
    """Parse text that begins with a calendar date to that local date.

    Dates outside ``valid_range`` (the open-end sentinel 9999-01-01 among
    them), impossible dates and any other text become null.  ISO date text
    orders like the dates, so the range is tested on the text.
    """
    lo, hi = valid_range
    text = F.regexp_extract(_col(c), _LEADING_DATE, 1)
    return F.when(text.between(lo, hi), text).try_cast("date")


def plain_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real date; anything else is null."""
    return F.regexp_extract(_col(c), _PLAIN_DATE, 1).try_cast("date")


def month_year_expiry(c: Column | str) -> Column:
    """Turn ``MM/yy`` into the last day of that month in year 20yy.

    The strict ``MM/yy`` pattern rejects month 00, 13 and above, and any
    other text.
    """
    return F.last_day(F.try_to_date(_col(c), "MM/yy"))


def decimal_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse signed decimal text, spaces allowed around it, to a decimal."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def comparable_email(c: Column | str) -> Column:
    """An email in lower case without white space of any kind at either end."""
    return F.lower(F.regexp_replace(_col(c), _OUTER_SPACE, ""))


def mask_email(c: Column | str) -> Column:
    """Hide the inside of an email's local part, keeping length and domain.

    The email splits at its first ``@``.  A local part of up to two
    characters is fully starred; a longer one keeps its first and last
    character.  Values without ``@`` and nulls pass through.
    """
    c = _col(c)
    at = F.instr(c, "@")
    local = F.substring(c, F.lit(1), at - 1)
    rest = F.substring(c, at, F.length(c))
    n = F.length(local)
    masked_local = F.when(n <= 2, F.repeat(F.lit("*"), n)).otherwise(
        F.concat(F.substring(local, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(local, -1, 1))
    )
    return F.when(at > 0, F.concat(masked_local, rest)).otherwise(c)


def plan_type(description: Column | str, code: Column | str) -> Column:
    """Label a plan by the ordered keyword rules.

    The description is tested, lower-cased; the code is used only when the
    description is null.
    """
    text = F.lower(F.coalesce(_col(description), _col(code)))
    label = None
    for keywords, name in PLAN_TYPE_RULES:
        hit = F.lit(False)
        for k in keywords:
            hit = hit | text.contains(k)
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    return label.otherwise(F.lit(PLAN_TYPE_OTHER))


def date_key(d: Column | str) -> Column:
    """The ``yyyyMMdd`` integer key of a date (null for null)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column | str) -> Column:
    """Weekday from Monday 0 to Sunday 6."""
    return F.weekday(_col(d)).cast("int")


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(day_of_week(d) >= 5, 1).otherwise(0).cast("int")


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``.

    Built from the value's calendar fields, so no session time zone and no
    daylight-saving gap enters: 02:30 on a spring-forward day stays 02:30.
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    micros = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * 86_400_000_000 + minutes * 60_000_000 + micros


def from_wall_clock_micros(m: Column | str) -> Column:
    """The ``timestamp_ntz`` that ``wall_clock_micros`` maps to ``m``."""
    m = _col(m)
    day = F.floor(m / 86_400_000_000)
    rest = m - day * 86_400_000_000
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    seconds = ((rest % 60_000_000) / 1_000_000).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                (rest / 3_600_000_000).cast("int"), ((rest / 60_000_000) % 60).cast("int"), seconds)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """End minus start in fractional minutes on the wall clock; negative if the
    end is earlier.  The same in every session time zone."""
    micros = wall_clock_micros(end) - wall_clock_micros(start)
    return (micros / F.lit(60_000_000.0)).cast("double")


def month_label(c: Column | str) -> Column:
    """The ``yyyy-MM`` month of a date or timestamp, from its calendar fields
    (so no session time zone enters)."""
    return F.substring(_col(c).cast("date").cast("string"), 1, 7)


def year_range(c: Column | str, year: int, timestamp: bool = True) -> Column:
    """``c`` falls in ``year``: a half-open range that Parquet scans can use."""
    c = _col(c)
    if timestamp:
        lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    else:
        lo = F.lit(f"{year}-01-01").cast("date")
        hi = F.lit(f"{year + 1}-01-01").cast("date")
    return (c >= lo) & (c < hi)


def text_year_prefix(c: Column | str, year: int) -> Column:
    """Raw date text that can only parse into ``year``.

    Parsed dates keep the year as written, so this prefix test is a
    necessary condition for ``year_range`` on the parsed value.  It is a
    plain string predicate, so Parquet row groups whose text statistics
    exclude the year are skipped at scan time.
    """
    return _col(c).startswith(f"{year}-")
