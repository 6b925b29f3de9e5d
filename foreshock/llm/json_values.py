"""Strict parsing, canonical serialization and schema validation of JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from decimal import MAX_PREC, MIN_EMIN, Context, Decimal
from fractions import Fraction
from urllib.parse import unquote

Schema = dict | bool

JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float, Decimal),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each keyword to the JSON type it applies to and a predicate over the value and the keyword's argument.
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, limit: len(value) >= limit),
    "maxProperties": ("object", lambda value, limit: len(value) <= limit),
}
COMBINATORS = {"allOf": all, "anyOf": any, "oneOf": lambda matches: sum(matches) == 1}

# Keywords that are not implemented. Validation raises on reaching one, since the value cannot be fully checked.
UNSUPPORTED_KEYWORDS = frozenset(
    "unevaluatedItems unevaluatedProperties additionalItems dependencies $dynamicRef".split()
)

ENCODER = json.JSONEncoder(ensure_ascii=False, allow_nan=False)
EXACT_DECIMAL_CONTEXT = Context(prec=MAX_PREC, Emin=MIN_EMIN)


def parse(text: str) -> object:
    """Parse ``text`` without losing precision. Duplicate keys, NaN and unpaired surrogates raise ``ValueError``."""
    value = json.loads(text, parse_float=_parse_number, object_pairs_hook=_parse_object)
    canonical(value).encode()
    return value


def _parse_number(text: str) -> int | Decimal:
    if math.isinf(float(text)):
        raise ValueError("number out of range")
    try:
        number = Decimal(text)
    except ArithmeticError as error:
        raise ValueError("exponent out of range") from error
    return int(number) if number == number.to_integral_value() else number


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def canonical(value: object) -> str:
    """Serialize to canonical JSON: keys sorted by code point, no whitespace, normalized numbers, minimal escaping."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{ENCODER.encode(name)}:{canonical(value[name])}"
                for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        str(value.normalize(EXACT_DECIMAL_CONTEXT)).lower()
        if isinstance(value, Decimal)
        else ENCODER.encode(value)
    )


def is_reference(value: object) -> bool:
    """Return whether ``value`` is ``{"$ref": name}``, a placeholder for an unresolved value."""
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def violations(
    value: object, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield ``path: keyword`` for each JSON Schema constraint that ``value`` violates.

    Supports ``type``, ``enum``, ``const``, ``not``, ``if``, ``required``, ``properties``, ``patternProperties``,
    ``additionalProperties``, ``propertyNames``, ``dependentRequired``, ``dependentSchemas``, ``prefixItems``,
    ``items``, ``contains``, everything in ``LIMIT_KEYWORDS`` and ``COMBINATORS``, and ``$ref`` within ``root``.
    ``UNSUPPORTED_KEYWORDS`` raise ``ValueError``; all other keywords are treated as annotations. A placeholder (see
    ``is_reference``) is valid wherever a value is allowed.
    """
    if isinstance(schema, bool) or is_reference(value):
        yield from [f"{path}: not allowed"] if schema is False else []
        return
    if unsupported := UNSUPPORTED_KEYWORDS.intersection(schema):
        raise ValueError(f"Cannot check {min(unsupported)}")
    root = schema if root is None else root

    def matches_schema(subschema: Schema) -> bool:
        return not any(violations(value, subschema, path, root))

    type_names = schema.get("type", list(JSON_TYPES))
    if not any(
        type(value) in JSON_TYPES[name]
        for name in ([type_names] if isinstance(type_names, str) else type_names)
    ):
        yield f"{path}: type"
    allowed_values = [schema["const"]] if "const" in schema else schema.get("enum")
    if allowed_values is not None and canonical(value) not in map(
        canonical, allowed_values
    ):
        yield f"{path}: enum"
    for keyword, argument in schema.items():
        if (
            keyword in LIMIT_KEYWORDS
            and type(value) in JSON_TYPES[LIMIT_KEYWORDS[keyword][0]]
            and not LIMIT_KEYWORDS[keyword][1](value, argument)
        ):
            yield f"{path}: {keyword}"
        elif keyword in COMBINATORS and not COMBINATORS[keyword](
            map(matches_schema, argument)
        ):
            yield f"{path}: {keyword}"
        elif keyword == "not" and matches_schema(argument):
            yield f"{path}: not"
        elif keyword == "if":
            yield from violations(
                value,
                schema.get("then" if matches_schema(argument) else "else", True),
                path,
                root,
            )
        elif keyword == "$ref":
            yield from violations(value, _resolve_pointer(argument, root), path, root)
    if isinstance(value, list) and "contains" in schema:
        match_count = sum(
            not any(violations(item, schema["contains"], path, root)) for item in value
        )
        if (
            not schema.get("minContains", 1)
            <= match_count
            <= schema.get("maxContains", match_count)
        ):
            yield f"{path}: contains"
    if isinstance(value, dict):
        dependencies = [
            dep
            for name in value
            for dep in schema.get("dependentRequired", {}).get(name, ())
        ]
        required = dict.fromkeys([*schema.get("required", ()), *sorted(dependencies)])
        yield from (
            f"{path}.{name}: required" for name in required if name not in value
        )
        for name in sorted(value):
            yield from violations(
                value, schema.get("dependentSchemas", {}).get(name, True), path, root
            )
            if any(violations(name, schema.get("propertyNames", True), path, root)):
                yield f"{path}.{name}: propertyNames"
    for segment, member, member_schema in _iter_members(value, schema):
        yield from violations(member, member_schema, path + segment, root)


def _iter_members(value: object, schema: dict) -> Iterator[tuple[str, object, Schema]]:
    """Yield (path segment, member, subschema) for each object or array member, once per applicable subschema."""
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        pattern_properties = schema.get("patternProperties", {})
        for name in sorted(value):
            subschemas = [properties[name]] if name in properties else []
            subschemas += [
                subschema
                for pattern, subschema in pattern_properties.items()
                if re.search(pattern, name)
            ]
            for subschema in subschemas or [schema.get("additionalProperties", True)]:
                yield f".{name}", value[name], subschema
    elif isinstance(value, list):
        prefix_items = schema.get("prefixItems", [])
        for index, item in enumerate(value):
            yield f"[{index}]", item, (
                prefix_items[index]
                if index < len(prefix_items)
                else schema.get("items", True)
            )


def _resolve_pointer(pointer: str, root: Schema) -> Schema:
    """Resolve a JSON pointer such as ``#/$defs/point`` against ``root``."""
    document, *segments = unquote(pointer).split("/")
    if document != "#":
        raise ValueError(f"{pointer} lies outside the schema")
    for segment in segments:
        root = root[
            (
                int(segment)
                if isinstance(root, list)
                else segment.replace("~1", "/").replace("~0", "~")
            )
        ]
    return root
