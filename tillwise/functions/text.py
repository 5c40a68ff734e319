"""Scalar Column expressions. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and controls, the
# separator block U+001C..U+001F, NEL, no-break space and the Unicode spaces.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts, tz: str = "UTC") -> Column:
    """The local date-time of an instant in zone ``tz`` as a zone-less timestamp.

    Independent of the session time zone, so dates and formatted times do not move
    when a cluster runs with another default zone.
    """
    spark = SparkSession.getActiveSession()
    session_tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    if session_tz == tz == "UTC":
        return _col(ts).cast("timestamp_ntz")
    # From the instant itself: local time is ambiguous in the hour that a clock change repeats.
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit("1970-01-01").cast("timestamp_ntz"))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_date(ts, tz: str = "UTC") -> Column:
    """Calendar date of an instant in ``tz`` (UTC by default)."""
    return F.to_date(wall_clock(ts, tz))


def utc_month(ts, tz: str = "UTC") -> Column:
    """First day of the calendar month of an instant in ``tz``."""
    return F.trunc(utc_date(ts, tz), "month")


def format_time(ts, pattern: str, tz: str = "UTC") -> Column:
    """Format an instant in ``tz``; 'dd MMM, hh:mm a' for the sales log, 'dd-MM-yyyy' for invoices."""
    return F.date_format(wall_clock(ts, tz), pattern)


def format_money(amount, prefix: str = "") -> Column:
    """Two decimals with commas every three digits, the prefix before any minus sign."""
    return F.concat(F.lit(prefix), F.format_number(_col(amount), 2))


def strip_outer_space(text) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(text), f"^{_WS}+|{_WS}+$", "")


def normalize_phone(phone, code: str = "91") -> Column:
    """Trimmed phone, with the dialing code put in front of a 10-character number lacking it."""
    p = strip_outer_space(phone)
    return F.when((F.length(p) == 10) & ~p.startswith(code), F.concat(F.lit(code), p)).otherwise(p)


def or_default(text, default: str) -> Column:
    """Replace null or empty text by ``default``."""
    return F.coalesce(F.nullif(_col(text), F.lit("")), F.lit(default))


def percent_encode(text) -> Column:
    """UTF-8 percent-encoding keeping letters, digits, '-', '.', '_', '~' and '/'.

    The built-in form encoder keeps '*' and writes a space as '+', '~' and '/' escaped;
    four replacements turn it into the path-style encoding links need.
    """
    enc = F.url_encode(_col(text))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


LABEL_MARK = " (Stock:"


def product_label(name, stock) -> Column:
    """The till's pick-list text, e.g. 'Switch (Stock: 5)'."""
    return F.concat(_col(name), F.lit(" (Stock: "), _col(stock).cast("string"), F.lit(")"))


def parse_label(label) -> Column:
    """The product name of a pick-list label: the text before the first ' (Stock:'."""
    return F.substring_index(_col(label), LABEL_MARK, 1)


def collapse_space_lower(text) -> Column:
    """Trim, squeeze inner white space to one space and lower-case (Unicode)."""
    squeezed = F.regexp_replace(strip_outer_space(text), f"{_WS}+", " ")
    return F.lower(squeezed)
