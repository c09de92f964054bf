"""Strict JSON parsing that preserves the original formatting of numbers.

On its own, `from_json` rewrites 45.50 as 45.5, cannot distinguish 0 from "0" in a map of strings, and
ignores trailing content after the first value. `parse_json` therefore quotes every numeric or boolean
member value and prefixes it with a marker character. The other functions here operate on this marked
JSON, and `plain_text` strips the markers. Markers already present in the data are escaped until then.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoevents.functions.binding import bind

# Unicode reserves these noncharacters for internal use.
MARK, ESCAPE = chr(0xFDD0), chr(0xFDD1)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LITERAL_PATTERN = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false)"
_NEXT_LITERAL_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+{_LITERAL_PATTERN}))*+:\s*+)({_LITERAL_PATTERN})'
_RESERVED_CHARS = f"{MARK}{ESCAPE}"
_NEXT_RESERVED_PATTERN = rf"(?i)\G((?:[^\\{_RESERVED_CHARS}]++|\\(?!ufdd[01]).)*+)([{_RESERVED_CHARS}]|\\ufdd[01])"
_FALSY_PATTERN = rf"^(?:{MARK}(?:false|-?0(?:\.0+)?(?:[eE].*)?)|\[\]|\{{\}}|)\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column) -> Column:
    """Parse text into compact, marked JSON; null unless the input is exactly one valid JSON value."""
    escaped = F.regexp_replace(text, _NEXT_RESERVED_PATTERN, f"$1{ESCAPE}$2")
    escaped = F.when(
        _contains_any(text, MARK, ESCAPE, r"\uf", r"\uF"), escaped
    ).otherwise(text)
    marked = F.regexp_replace(escaped, _NEXT_LITERAL_PATTERN, f'$1"{MARK}$2"')
    # Append a sentinel element, which the parser reaches only if the value has no trailing content.
    parsed = F.from_json(
        F.concat(F.lit("["), marked, F.lit(",0]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed,
        lambda items: F.when(F.size(items) == 2, F.coalesce(items[0], F.lit("null"))),
    )


def escape_markers(text: Column) -> Column:
    """Escape reserved characters in non-JSON text so that it can be used as a value in marked JSON."""
    escaped = F.regexp_replace(text, f"[{_RESERVED_CHARS}]", f"{ESCAPE}$0")
    return F.when(_contains_any(text, MARK, ESCAPE), escaped).otherwise(text)


def members(value: Column) -> Column:
    """Parse a JSON object into a map of keys to marked values; null for any other value."""
    return F.from_json(value, "map<string,string>")


def object_or_empty(value: Column) -> Column:
    """Return the value if it is a JSON object, or an empty object otherwise."""
    return bind(value, lambda x: F.when(is_object(x), x).otherwise("{}"))


def elements(value: Column) -> Column:
    """Parse a JSON array into its marked elements; empty for any other value."""
    return F.coalesce(F.from_json(value, "array<string>"), F.array())


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_true(value: Column) -> Column:
    """Check whether a member is the boolean true, as opposed to the string "true". Never returns null."""
    return value.eqNullSafe(f"{MARK}true")


def null_if_falsy(value: Column) -> Column:
    """Return a member's value, or null if it is empty, zero or false. The string "0" is truthy."""
    return F.when(~value.rlike(_FALSY_PATTERN), value)


def as_integer(value: Column) -> Column:
    """Cast a member written as an integer literal to bigint; null for decimals, strings and other values."""
    return F.when(
        value.rlike(rf"^{MARK}-?\d+\z"), F.substr(value, F.lit(2)).try_cast("bigint")
    )


def plain_text(value: Column) -> Column:
    """Convert a marked value to plain text: strings unescaped, numbers as written, other values as JSON."""
    unmarked = F.regexp_replace(value, f'^{MARK}|"{MARK}([^"]*+)"|{ESCAPE}(.)', "$1$2")
    return F.when(_contains_any(value, MARK, ESCAPE), unmarked).otherwise(value)


def _contains_any(text: Column, *substrings: str) -> Column:
    return reduce(operator.or_, map(text.contains, substrings))
