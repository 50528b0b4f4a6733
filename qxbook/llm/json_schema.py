"""Validate JSON values against a JSON Schema using Spark's built-in variant functions."""

import json
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each range or length keyword to the JSON type it applies to and its comparison operator.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Maps the first character of serialized JSON to its type; any other character means a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(
    value: Column,
    schema: Mapping,
    exempt: Callable[[Column], Column] | None = None,
    path: Column | None = None,
) -> Column:
    """Return a variant's schema violations as an array of strings like ``$.days: maximum``.

    Missing values produce no violations, nor do values at any depth for which ``exempt`` is true.
    Unsupported keywords raise ``ValueError`` rather than being ignored.
    """
    if (
        unsupported := set(schema)
        - _VALIDATION_KEYWORDS
        - set(_BOUND_KEYWORDS)
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError("additionalProperties must be true or false")
    path = F.lit("$") if path is None else path
    failures = _check_value_rules(value, schema)
    messages = [
        F.when(failed, F.concat(path, F.lit(rule))) for rule, failed in failures.items()
    ]
    violation_arrays = [F.array(*messages).cast("array<string>")]
    for name, subschema in schema.get("properties", {}).items():
        property_path = F.concat(path, F.lit(f".{name}"))
        violation_arrays.append(
            find_violations(_as_object(value)[name], subschema, exempt, property_path)
        )
    if "items" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            return find_violations(
                item, schema["items"], exempt, F.format_string("%s[%d]", path, index)
            )

        violation_arrays.append(F.flatten(F.transform(_as_array(value), validate_item)))
    violations = F.array_compact(F.flatten(F.array_compact(F.array(*violation_arrays))))
    return (
        F.when(exempt(value), F.array()).otherwise(violations) if exempt else violations
    )


def _check_value_rules(value: Column, schema: Mapping) -> dict[str, Column]:
    """Map each non-nested rule to a boolean column that is true when the value violates it."""
    json_type = _json_type(value)
    properties = _as_object(value)
    number = value.try_cast("double")
    text = value.try_cast("string")
    operands = {
        "number": number,
        "string": F.length(text),
        "array": F.size(_as_array(value)),
    }
    failures = {
        f": {keyword}": (json_type == applies_to)
        & ~compare(operands[applies_to], schema[keyword])
        for keyword, (applies_to, compare) in _BOUND_KEYWORDS.items()
        if keyword in schema
    }
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        is_allowed_integer = (
            (json_type == "number")
            & (number % 1 == 0)
            & F.lit("integer" in allowed_types)
        )
        failures[": type"] = ~json_type.isin(allowed_types) & ~is_allowed_integer
    if "enum" in schema:
        choices = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        failures[": enum"] = ~F.to_json(value).isin(choices)
    if "pattern" in schema:
        failures[": pattern"] = (json_type == "string") & ~text.rlike(schema["pattern"])
    for name in schema.get("required", ()):
        failures[f".{name}: required"] = ~F.map_contains_key(properties, name)
    if schema.get("additionalProperties") is False:
        allowed_names = list(schema.get("properties", ()))
        names = F.map_keys(properties)
        failures[": additionalProperties"] = F.exists(
            names, lambda name: ~name.isin(allowed_names)
        )
    return failures


def _as_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _json_type(value: Column) -> Column:
    first_char = F.substring(F.to_json(value), 1, 1)
    type_map = F.create_map(
        *[F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair]
    )
    return F.when(value.isNotNull(), F.coalesce(type_map[first_char], F.lit("number")))
