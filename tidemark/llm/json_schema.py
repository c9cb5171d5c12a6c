"""Validate JSON values against a schema using only DataFrame functions."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    nvl,
    parse_json,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

Schema = Mapping[str, Any]

# Patterns that identify each JSON type from its canonical serialisation.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^[-0-9]",
    "integer": "^[-0-9]",
    "boolean": "^[tf]",
    "null": "^n",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """What is wrong with the variant ``value``, as an array of texts like ``$.days: maximum``.

    A value that is missing breaks no rule. A keyword that cannot be checked is refused, so that no value
    passes unexamined.
    """
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"the schema of {path} has unsupported keywords: {', '.join(sorted(unsupported))}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties of {path} must be true or false")
    members = try_variant_get(value, "$", "map<string, variant>")
    elements = try_variant_get(value, "$", "array<variant>")

    messages = (
        when(failed, f"{path}{rule}")
        for rule, failed in _build_rule_checks(value, members, elements, schema)
    )
    violations = [array_compact(array(*messages).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(
                try_element_at(members, lit(name)), subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        item_violations = transform(
            elements,
            lambda element: find_violations(element, schema["items"], f"{path}[]"),
        )
        violations.append(nvl(array_distinct(flatten(item_violations)), array()))
    return concat(*violations)


def _build_rule_checks(
    value: Column, members: Column, elements: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield a message suffix and a violation flag (null if not applicable) for each rule at one schema level."""
    serialised = to_json(value)
    text = when(serialised.startswith('"'), try_variant_get(value, "$", "string"))
    number = serialised.try_cast("double")

    def matches_type(json_type: str) -> Column:
        return serialised.rlike(_TYPE_PATTERNS[json_type]) & (
            number % 1 == 0 if json_type == "integer" else True
        )

    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~array_contains(array(*map(matches_type, allowed_types)), True)
    if "enum" in schema:
        yield ": enum", ~serialised.isin(
            *(to_json(parse_json(lit(json.dumps(item)))) for item in schema["enum"])
        )
    if "pattern" in schema:
        yield ": pattern", ~text.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(text)),
        ("minItems", "maxItems", array_size(elements)),
    ):
        if min_keyword in schema:
            yield f": {min_keyword}", actual < schema[min_keyword]
        if max_keyword in schema:
            yield f": {max_keyword}", actual > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(members, name)
    if schema.get("additionalProperties") is False:
        allowed_keys = lit(list(schema.get("properties", ()))).cast("array<string>")
        yield ": additionalProperties", array_size(
            array_except(map_keys(members), allowed_keys)
        ) > 0
