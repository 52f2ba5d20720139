"""Type tests and typed reads on parsed JSON (``VariantType``) values.

A variant keeps JSON's own types, so a field can be told apart when it is
absent (SQL NULL), JSON null, an integer, a whole or fractional decimal, a
string or a container.  ``from_json`` with a fixed schema cannot: it turns
numbers into strings and cannot tell ``{}`` from an object with other keys.
All tests return non-NULL booleans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")
_INT_TEXT = r"^[+-]?[0-9]+$"
# A JSON string counts as a number when it is written as a decimal number.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# ISO-8601 date or date and time, in the extended form; the basic form is rewritten to it.
_ISO_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
             r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")
_BASIC_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})"
_MARK = "end of the document"


def strict_parse(text: Column) -> Column:
    """Parse JSON text; NULL also when anything follows the value.

    The parser stops after the first value, so the text is made the first of
    two array elements, and the second one must come out in second place.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]'))), "$", "array<variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == _MARK)
    return F.when(whole, F.get(pair, F.lit(0)))


def iso_time(text: Column) -> Column:
    """The time that an ISO-8601 text names; NULL for any other text, such as a time without a date."""
    extended = F.regexp_replace(text, _BASIC_TIME, "$1-$2-$3T$4:$5:$6")
    return F.when(extended.rlike(_ISO_TIME), F.try_to_timestamp(extended))


def at(v: Column, path: str) -> Column:
    """The value at a JSON path (``$.a.b``); NULL when absent or not reachable."""
    return F.variant_get(v, path, "variant")


def _yes(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def absent(v: Column) -> Column:
    return v.isNull()


def is_null(v: Column) -> Column:
    return _yes(F.is_variant_null(v))


def absent_or_null(v: Column) -> Column:
    return absent(v) | is_null(v)


def is_string(v: Column) -> Column:
    return _yes(kind(v) == "STRING")


def is_bool(v: Column) -> Column:
    return _yes(kind(v) == "BOOLEAN")


def _is_decimal(v: Column) -> Column:
    return _yes(kind(v).startswith("DECIMAL"))


def is_number(v: Column) -> Column:
    """A JSON number, or a string that converts to one."""
    t = kind(v)
    numeric = t.isin(*_INT_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")
    text = (t == "STRING") & F.try_variant_get(v, "$", "string").rlike(_DECIMAL_TEXT)
    return _yes(numeric | text)


def is_integer(v: Column, column_type: str = "bigint") -> Column:
    """An integer: a JSON integer, a whole number written with a fraction
    (``12.0``) or an integer string (``"12"``), that fits a column of ``column_type``."""
    t = kind(v)
    as_long = F.try_variant_get(v, "$", column_type)
    as_double = F.try_variant_get(v, "$", "double")
    whole = (t.startswith("DECIMAL") | t.isin(*_FLOAT_TYPES)) & (as_double == F.floor(as_double))
    text = (t == "STRING") & F.try_variant_get(v, "$", "string").rlike(_INT_TEXT)
    return _yes((t.isin(*_INT_TYPES) | whole | text) & as_long.isNotNull())


def is_object(v: Column) -> Column:
    """A JSON object (``{}`` included); the cast to an empty struct reads no fields."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_empty_object(v: Column) -> Column:
    return _yes(kind(v) == "OBJECT<>")


def as_array(v: Column) -> Column:
    """The value as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def get(v: Column, path: str, spark_type: str) -> Column:
    """Typed read of a field; NULL when absent, null or not convertible."""
    return F.try_variant_get(v, path, spark_type)


def object_json(v: Column) -> Column:
    """Compact JSON text of a non-empty object, else NULL."""
    return F.when(is_object(v) & ~is_empty_object(v), F.to_json(v))
