"""Reading names, dates and numbers out of dirty text. What cannot be read becomes null."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR_PATTERN = r"[^a-z0-9_]+"
ISO_LIKE_DATE_PATTERN = r"(?s)^\s*+(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)?\s*+\z"
DECIMAL_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
DEFAULT_DOWNLOAD_NAME = "downloaded_resource"


def strip(text: Column) -> Column:
    """Remove white space of any kind from both ends, where `trim` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalize_name(name: str) -> str:
    """The lower-case, underscore-separated spelling of a column name."""
    return "_".join(re.split(NAME_SEPARATOR_PATTERN, name.strip().lower()))


def normalized_name(name: Column) -> Column:
    """`normalize_name` for names that are data, such as the headers of many files."""
    return F.regexp_replace(F.lower(strip(name)), NAME_SEPARATOR_PATTERN, "_")


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Read yyyy, yyyy-M or yyyy-M-d, ignoring a time after a full date; then `extra_formats`."""
    # The cast alone would also take signed and longer years. Most rows skip the slow pattern.
    starts_with_year = text.between("0001", "9999") & (F.substring(text, 5, 1) == "-")
    iso = F.when(
        starts_with_year | text.rlike(ISO_LIKE_DATE_PATTERN), text.try_cast("date")
    )
    return F.coalesce(
        iso, *[F.try_to_date(strip(text), pattern) for pattern in extra_formats]
    )


def parse_number(text: Column) -> Column:
    """Read a decimal number. An exponent is allowed, and a huge one gives an infinity."""
    # The cast alone would also take NaN, 4.5d and 0x1p3. Most rows skip the slow pattern.
    is_plain = (
        F.substring(text, -1, 1).between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return F.when(
        is_plain | text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double")
    )


def finite_or_null(number: Column) -> Column:
    """The number, or null for NaN and the infinities."""
    return F.when(F.abs(number) < math.inf, number)


def percent_decode(text: Column) -> Column:
    """Decode %-escapes as UTF-8. A '+' or a stray '%' stays as it is."""
    strict = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    decoded = F.url_decode(F.replace(strict, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def url_file_name(url: Column) -> Column:
    """The decoded last piece of a URL's path."""
    path = F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )
    piece = F.substring_index(path, "/", -1)
    return F.when(piece != "", percent_decode(piece)).otherwise(DEFAULT_DOWNLOAD_NAME)
