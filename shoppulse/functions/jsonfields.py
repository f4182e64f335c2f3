"""Reading fields of schemaless JSON message bodies.

Bodies are parsed once into a VARIANT; fields are then read by name with
their JSON type available, which plain ``from_json`` cannot tell (a quoted
number and a number both arrive as text there).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a top-level value.
_WS = "[ \\t\\n\\r]*"


def parse_object(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else null.

    Null, blank, invalid JSON, arrays, numbers, strings and the null literal
    all give null. Text after the closing brace makes the body invalid.
    """
    # The parser stops after the first value. As the only element of an array, a
    # body can't hide a second one, unless it closes that array itself.
    closes = body.rlike(rf"\}}{_WS}\]{_WS}\[{_WS}\{{")
    inside = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    shaped = (body.rlike(rf"^{_WS}\{{") & body.rlike(rf"\}}{_WS}\z")
              & F.try_variant_get(alone, "$[1]", "variant").isNull() & (~closes | inside.isNotNull()))
    return F.when(shaped, F.try_variant_get(alone, "$[0]", "variant"))


def has_long_number(body: Column) -> Column:
    """Whether a number in the text may read differently once parsed: one with a
    fraction, an exponent, a negative zero or more than 17 digits."""
    return body.rlike(rf"[:,\[]{_WS}(?:-0|-?[0-9]+[.eE]|-?[0-9]{{18}})")


def with_quoted_numbers(body: Column) -> Column:
    """JSON text with every number as a string of its digits. Each match begins where
    the one before ended and steps over whole strings, so text is left alone."""
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    return F.regexp_replace(body, rf'\G((?:[^"0-9-]++|{string})*+)(-?[0-9][-+0-9.eE]*+)', '$1"$2"')


def _path(name: str) -> str:
    return f"$['{name}']"


def field(v: Column, name: str) -> Column:
    """The field's value as a VARIANT, null when absent."""
    return F.try_variant_get(v, _path(name), "variant")


def field_kind(v: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<..> or ARRAY<..>; null when absent."""
    return F.schema_of_variant(field(v, name))


def field_text(v: Column, name: str) -> Column:
    """The field as text: a string's characters, a number's digits; null when
    the field is absent or JSON null."""
    return F.try_variant_get(v, _path(name), "string")


def string_field(v: Column, name: str) -> Column:
    """The field's text only when it is a JSON string, else null."""
    return F.when(field_kind(v, name) == "STRING", field_text(v, name))


def nonempty_string_field(v: Column, name: str) -> Column:
    """The field's text when it is a non-empty JSON string, else null."""
    s = string_field(v, name)
    return F.when(s != "", s)


def int_field(v: Column, name: str) -> Column:
    """INT when the value is a JSON integer or a string of decimal digits."""
    kind = field_kind(v, name)
    text = field_text(v, name)
    return (F.when(kind == "BIGINT", F.try_variant_get(v, _path(name), "int"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("int")))
