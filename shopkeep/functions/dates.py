"""Reading the invoice time.

Invoice dates arrive in two layouts: ISO ``yyyy-MM-dd HH:mm:ss`` and the
shop system's ``M/d/yyyy H:mm`` (month, day and hour with one or two digits,
minutes with two).  Anything else, an impossible calendar date, surrounding
spaces or an empty string reads as no time.  No time zone is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LAYOUT = "yyyy-MM-dd HH:mm:ss"
SHOP_LAYOUT = "M/d/yyyy H:mm"
INVOICE_LAYOUTS = (ISO_LAYOUT, SHOP_LAYOUT)


def parse_local_time(col: Column | str, layouts=INVOICE_LAYOUTS) -> Column:
    """First layout that reads ``col`` as a zone-less timestamp, else null.

    ``try_to_timestamp`` decides whether a layout fits (strict calendar
    checks, no exception under ANSI mode); the value itself comes from
    ``to_timestamp_ntz`` so the wall-clock time never passes through the
    session zone.  For the invoice layouts prefer ``invoice_time``, which
    avoids the parser altogether.
    """
    c = F.col(col) if isinstance(col, str) else col
    branches = None
    for layout in layouts:
        fmt = F.lit(layout)
        fits = F.try_to_timestamp(c, fmt).isNotNull()
        value = F.to_timestamp_ntz(c, fmt)
        branches = F.when(fits, value) if branches is None else branches.when(fits, value)
    return branches.otherwise(F.lit(None).cast("timestamp_ntz"))


ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SHOP_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def invoice_time(col: Column | str = "InvoiceDate") -> Column:
    """The invoice time of a line, or null when its date cannot be read.

    Same result as ``parse_local_time`` with the two invoice layouts, built
    without a date parser: a regular expression checks the layout, the
    fields are cut out with plain string functions, and
    ``try_make_timestamp_ntz`` rejects impossible dates and times.  Failed parses raise no exceptions internally, which
    keeps the expression fast on columns with many unreadable values.
    """
    c = F.col(col) if isinstance(col, str) else col

    def num(text: Column) -> Column:
        return text.cast("int")

    iso_ts = F.when(num(F.substring(c, 18, 2)) < 60, F.try_make_timestamp_ntz(
        num(F.substring(c, 1, 4)), num(F.substring(c, 6, 2)), num(F.substring(c, 9, 2)),
        num(F.substring(c, 12, 2)), num(F.substring(c, 15, 2)), num(F.substring(c, 18, 2))))
    day_part, time_part = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    shop_ts = F.try_make_timestamp_ntz(
        num(F.substring_index(day_part, "/", -1)),
        num(F.substring_index(day_part, "/", 1)),
        num(F.substring_index(F.substring_index(day_part, "/", 2), "/", -1)),
        num(F.substring_index(time_part, ":", 1)),
        num(F.substring_index(time_part, ":", -1)),
        F.lit(0))
    # The shop layout is the common one, so it is tested first.  Every cast
    # below runs only after its layout's pattern matched, so it never meets
    # a non-digit field.
    return (F.when(c.rlike(SHOP_TEXT), shop_ts)
            .when(c.rlike(ISO_TEXT), iso_ts)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def hour_of(ts: Column) -> Column:
    """The full hour of a zone-less time, whatever the session's zone."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def review_time(col: Column | str = "created_at") -> Column:
    """Review creation time, written as ``yyyy-MM-ddTHH:mm:ss``."""
    return parse_local_time(col, ("yyyy-MM-dd'T'HH:mm:ss",))


# The invoice-time rule in DuckDB's dialect, for reference queries that check
# the Spark jobs.  ``{col}`` is replaced by the column expression.
INVOICE_TIME_DUCKDB = (
    "(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
    "THEN try_strptime({col}, '%m/%d/%Y %H:%M') END)"
)


def invoice_time_duckdb(col: str = "InvoiceDate") -> str:
    return INVOICE_TIME_DUCKDB.format(col=col)
