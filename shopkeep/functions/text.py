"""Text cleaning, scoring and figure extraction.

Whitespace here means every character Python's ``str.split()`` treats as
whitespace: the ASCII controls tab to carriage return, the information
separators U+001C..U+001F, space, U+0085, no-break space, the Unicode space
separators and the line and paragraph separators.  Java's ``\\s`` covers only
part of that set, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts, as a regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(_col(col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_whitespace(col: Column | str) -> Column:
    """Strip the text and collapse every inner whitespace run to one space."""
    return F.regexp_replace(strip_whitespace(col), f"{WHITESPACE_CLASS}+", " ")


def length_score(clean_text: Column | str) -> Column:
    """Length-based placeholder score: cleaned characters / 1000, capped at 1.

    Null text scores 0.5.  ``least`` skips nulls, so the null guard comes
    first.  Length counts code points.
    """
    c = _col(clean_text)
    return (F.when(c.isNull(), F.lit(0.5))
            .otherwise(F.least(F.lit(1.0), F.char_length(c).cast("double") / F.lit(1000.0))))


def normalize_name(name: str) -> str:
    """Column-name rule: lower-case, each space becomes ``_``; nothing else."""
    return name.lower().replace(" ", "_")


def normalize_name_col(col: Column | str) -> Column:
    """``normalize_name`` as a column expression."""
    return F.replace(F.lower(_col(col)), F.lit(" "), F.lit("_"))


# Patterns for figures in report text: the label, any run of whitespace or
# colons, an optional dollar sign, then a run of digits, commas and dots.
# Matching ignores case and has no word boundaries.
LABEL_GAP = f"{WHITESPACE_CLASS[:-1]}:]*"
REVENUE_PATTERN = f"(?iu)revenue{LABEL_GAP}\\$?([0-9,.]+)"
PROFIT_PATTERN = f"(?iu)(net income|profit){LABEL_GAP}\\$?([0-9,.]+)"
YEAR_PATTERN = f"(?iu)(fiscal year|year){LABEL_GAP}([0-9]{{4}})"


def _first_group(text: Column, pattern: str, group: int) -> Column:
    found = F.regexp_extract(text, pattern, group)
    matched = F.regexp_like(text, F.lit(pattern))
    return F.when(matched, found)


def extract_revenue(text: Column | str) -> Column:
    """Revenue figure after the leftmost ``revenue`` label, commas removed."""
    return F.replace(_first_group(_col(text), REVENUE_PATTERN, 1), F.lit(","), F.lit(""))


def extract_profit(text: Column | str) -> Column:
    """Figure after the leftmost ``net income`` or ``profit`` label."""
    return F.replace(_first_group(_col(text), PROFIT_PATTERN, 2), F.lit(","), F.lit(""))


def extract_year(text: Column | str) -> Column:
    """Four digits after the leftmost ``fiscal year`` or ``year`` label."""
    return _first_group(_col(text), YEAR_PATTERN, 2)
