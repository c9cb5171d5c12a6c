"""Parse the top-level members of a JSON object, preserving value types and number formatting.

``from_json`` alone cannot distinguish ``"5"`` from ``5`` and normalizes ``1.50`` to ``1.5``. Each scalar
is therefore first encoded as a string *token* whose first character identifies its type::

    "abc" -> ":abc"        1.50 -> "1.50:"        true -> "true:"

``from_json`` returns objects and arrays as strings that start with their opening bracket, and ``null``
as null. Member names are strings, so they are encoded as tokens too.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    element_at,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    substr,
    substring_index,
    when,
)

WHITESPACE = r"[ \t\n\r]*+"

_STRING_PREFIX = ":"
# Also match an unterminated string at the end of the input, so that it is scanned only once.
_STRING = r'"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Skip unquoted literals used as member names, since quoting them would make malformed JSON valid.
_SCALAR = rf"(?s){_STRING}|((?>{_NUMBER}|true|false))(?!{WHITESPACE}:)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_members(text: Column) -> Column:
    """Parse the JSON object at the start of ``text`` into a map of name tokens to value tokens.

    The map preserves member order and duplicate names. Returns null if there is no such object.
    """
    tokenized = regexp_replace(text, _SCALAR, f'"$2{_STRING_PREFIX}$1"')
    parsed = from_json(tokenized, "map<string,string>", _STRICT_JSON_OPTIONS)
    return when(text.rlike(rf"\A{WHITESPACE}\{{"), parsed)


def string_token(text: Column) -> Column:
    """Encode ``text`` as a JSON string token."""
    return concat(lit(_STRING_PREFIX), text)


def get_member(tokens: Column, name_token: Column) -> Column:
    """Look up a member's value token, using the last occurrence of a duplicate name."""
    position_from_end = array_position(reverse(map_keys(tokens)), name_token).cast(
        "int"
    )
    return when(
        position_from_end > 0, element_at(map_values(tokens), -position_from_end)
    )


def is_string(token: Column) -> Column:
    return token.startswith(_STRING_PREFIX)


def is_nested(token: Column) -> Column:
    return token.startswith("{") | token.startswith("[")


def json_type(token: Column) -> Column:
    """Return the token's JSON type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin(f"true{_STRING_PREFIX}", f"false{_STRING_PREFIX}"), "boolean")
        .otherwise("number")
    )


def scalar_text(token: Column) -> Column:
    """Return the content of a string token, or the original text of a number or boolean token."""
    return when(is_string(token), substr(token, lit(2))).otherwise(
        substring_index(token, _STRING_PREFIX, 1)
    )
