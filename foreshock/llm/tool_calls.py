"""Convert tool-use conversation logs into validated transcripts in canonical JSON.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``, ``name``
and JSON ``arguments``) and, for tool results, ``tool_call_id``. An argument ``{"$ref": "<id>"}`` references the result
of another call in the same conversation. Tools respond asynchronously, so the log may be out of order.

Linking and ordering use only event metadata, which excludes texts and arguments. Those payloads are read again at the
end and shuffled once, to join them to their positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from foreshock.llm.frames import expand_struct
from foreshock.llm.json_values import canonical, is_reference, parse, violations
from foreshock.llm.tasks import apply_per_row
from foreshock.llm.topology import find_delayed_nodes
from foreshock.operators.joins import LookupTable, lookup, union_all
from foreshock.operators.ordering import running, tally
from foreshock.sources.workspace import materialize_as_parquet

CALL_KEYS = ["conversation", "call_id"]
# Unique key of an event. The digest comes first because Spark sorts by a number much faster than by a struct.
EVENT_KEYS = ["digest", "origin"]

# Tasks cache parsed schemas in a plain dict, because ``lru_cache`` would require them to import this package.
SCHEMA_CACHE_SIZE = 256
_parsed_schemas: dict[str, object] = {}

VALIDATION_RULES = {
    "missing_id": "kind != 'text' AND call_id IS NULL",
    "repeated_id": "node != CASE kind WHEN 'call' THEN call WHEN 'result' THEN result END",
    "no_result": "kind = 'call' AND result IS NULL",
    "no_call": "kind = 'result' AND call IS NULL",
    "unknown_reference": "dangling",
    "cycle": "kind = 'call' AND cyclic",
}


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, tool call and result, in the order a model should see them.

    ``tools`` has a ``name`` and the JSON Schema of its ``parameters``. The output has ``conv_id``, ``position``
    (consecutive from 0), ``turn``, ``kind``, ``call_id``, ``tool``, the message as canonical ``json``, its ``problems``
    (failed ``VALIDATION_RULES``, ``unknown_tool``, ``bad_schema``, ``bad_json`` and schema violations), and ``sound``,
    which is true if the whole conversation has no problems. Log order is preserved, except that a result directly
    follows its call, and a call comes after the results it references. Invalid rows are flagged but never dropped, and
    no step collects a whole conversation in one task.

    Input rows are deduplicated. Rows with a null ``conv_id`` form one conversation, null turns sort last, and messages
    within a turn are ordered by content hash. Null roles and texts become JSON nulls, and texts are never truncated.
    If several calls or results share an id, the first is linked. If a tool has several schemas, the lexicographically
    smallest is used. Empty input produces empty output.
    """
    events = _events(messages)
    positions = _assign_positions(
        _validate_events(_extract_event_metadata(events, tools))
    )
    # Materialized fields are nullable. The key types must match for the join to reuse the deduplication shuffle.
    payloads = events.withColumn(
        "origin", col("origin").cast(positions.schema["origin"].dataType)
    ).dropDuplicates(EVENT_KEYS)
    joined = payloads.join(positions, EVENT_KEYS).withColumn(
        "tool", expr("if(kind = 'result', called_tool, tool)")
    )
    return _with_json(joined).select(
        "origin.conv_id",
        "position",
        "origin.turn",
        "kind",
        "call_id",
        "tool",
        "json",
        "problems",
        "sound",
    )


def _events(messages: DataFrame) -> DataFrame:
    """Explode messages into one event per text, tool result and tool call."""
    envelope_cols = ["role", "tool_calls", "tool_call_id"]
    is_result = "(tool_call_id IS NOT NULL OR role <=> 'tool')"
    num_calls = "coalesce(array_size(tool_calls), 0)"
    first_part = f"if({is_result} OR text IS NOT NULL OR {num_calls} = 0, -1, 0)"
    digest = xxhash64(to_json(struct(*envelope_cols)), "text").alias("digest")
    hashed = messages.select("conv_id", "turn", "text", *envelope_cols, digest)
    parts = hashed.selectExpr(
        "*", f"explode(sequence({first_part}, {num_calls} - 1)) AS part"
    )
    return parts.selectExpr(
        "digest",
        "struct(conv_id, turn, part) AS origin",
        f"CASE WHEN part >= 0 THEN 'call' WHEN {is_result} THEN 'result' ELSE 'text' END AS kind",
        "role",
        "if(part < 0, text, NULL) AS text",
        "if(part < 0, tool_call_id, get(tool_calls, part).id) AS call_id",
        "get(tool_calls, part).name AS tool",
        "get(tool_calls, part).arguments AS arguments",
    )


def _extract_event_metadata(events: DataFrame, tools: DataFrame) -> DataFrame:
    """Return distinct events without payloads, adding argument ``references`` and validation errors (``faults``).

    ``node`` is a sequence number that increases in log order, one conversation after another.
    """
    # Wrapping the join key in a struct lets the null shared by all non-call events be salted like any other key.
    schemas = (
        tools.filter("name IS NOT NULL")
        .groupBy(struct(col("name").alias("tool")).alias("tool_key"))
        .agg(coalesce(F.min("parameters"), lit("true")).alias("schema"))
    )
    keyed = events.withColumn("tool_key", struct("tool"))
    with_schemas = LookupTable(schemas, 256 + octet_length("schema")).join_to(
        keyed, ["tool_key"], EVENT_KEYS
    )
    validation = apply_per_row(
        _validate_arguments,
        "references array<string>, faults array<string>",
        "kind",
        "arguments",
        "schema",
    )
    metadata = expand_struct(with_schemas, validation).select(
        *EVENT_KEYS, "kind", "call_id", "tool", "references", "faults"
    )
    log_order = [
        "origin.conv_id",
        asc_nulls_last("origin.turn"),
        "digest",
        "origin.part",
    ]
    return _with_sequence_number(metadata.distinct(), "node", log_order)


def _with_sequence_number(
    events: DataFrame, output_col: str, order_by: list[Column | str]
) -> DataFrame:
    """Materialize ``events`` with ``output_col`` increasing by ``order_by``, and add a non-null ``conversation`` key."""
    materialized = materialize_as_parquet(
        events.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    return materialized.withColumn(
        "conversation", struct(col("origin.conv_id").alias("conv_id"))
    )


def _validate_events(metadata: DataFrame) -> DataFrame:
    """Compute each event's ``problems`` and sort key. For a linked result, ``home`` is the node of its call."""
    links = materialize_as_parquet(_join_calls_and_results(metadata))
    references = metadata.select(
        "conversation", "node", explode("references").alias("call_id")
    )
    edges = materialize_as_parquet(
        lookup(references, links, CALL_KEYS, ["node"]).selectExpr(
            "node", "call AS before"
        )
    )
    delayed_nodes = find_delayed_nodes(edges.filter("before IS NOT NULL"))
    dangling = (
        edges.filter("before IS NULL").selectExpr("node", "true AS dangling").distinct()
    )
    dependency_lookup = LookupTable(
        delayed_nodes.join(dangling, "node", "full").withColumnRenamed("node", "home")
    )

    events_with_id = metadata.filter("call_id IS NOT NULL")
    weights = links.select(*CALL_KEYS, "weight")
    linked = union_all(
        lookup(events_with_id, links, CALL_KEYS, ["node"], weights),
        metadata.filter("call_id IS NULL"),
    ).withColumn("home", expr("if(node = result AND call IS NOT NULL, call, node)"))
    flagged = dependency_lookup.join_to(linked, ["home"], ["node"]).withColumn(
        "dangling", expr("dangling AND kind = 'call'")
    )
    failed_rules = array(
        *[
            when(expr(condition), rule_name)
            for rule_name, condition in VALIDATION_RULES.items()
        ]
    )
    return flagged.select(
        *EVENT_KEYS,
        coalesce("anchor", "home").alias("anchor"),
        coalesce("depth", lit(0)).alias("depth"),
        "home",
        "kind",
        "called_tool",
        concat(array_compact(failed_rules), "faults").alias("problems"),
    )


def _join_calls_and_results(metadata: DataFrame) -> DataFrame:
    """Hash-join the first call and first result of each call id. ``weight`` counts all events with that id."""
    events_with_id = metadata.filter("call_id IS NOT NULL")
    calls = (
        events_with_id.filter("kind = 'call'")
        .groupBy(*CALL_KEYS)
        .agg(
            F.min("node").alias("call"),
            min_by("tool", "node").alias("called_tool"),
            count("*").alias("calls"),
        )
    )
    results = (
        events_with_id.filter("kind = 'result'")
        .groupBy(*CALL_KEYS)
        .agg(F.min("node").alias("result"), count("*").alias("results"))
    )
    return calls.join(results.hint("shuffle_hash"), CALL_KEYS, "full").selectExpr(
        *CALL_KEYS,
        "call",
        "called_tool",
        "result",
        "coalesce(calls, 0) + coalesce(results, 0) AS weight",
    )


def _assign_positions(validated_events: DataFrame) -> DataFrame:
    """Compute each event's ``position`` in its conversation and whether the conversation is valid (``sound``)."""
    counts = {
        "earlier": tally().before(),
        "unsound": tally(size("problems") > 0).overall(),
    }
    sequenced = _with_sequence_number(
        validated_events, "place", ["anchor", "depth", "home", "kind"]
    )
    with_counts = running(sequenced, ["conversation"], "place", **counts)
    return with_counts.selectExpr(
        *EVENT_KEYS,
        "earlier AS position",
        "called_tool",
        "problems",
        "unsound = 0 AS sound",
    )


def _with_json(events: DataFrame) -> DataFrame:
    """Add each event's canonical ``json``. Only calls are serialised in Python, so texts stay in the JVM."""

    def to_sorted_json(**fields: Column) -> Column:
        columns = [value.alias(name) for name, value in sorted(fields.items())]
        return to_json(struct(*columns), {"ignoreNullFields": "false"})

    kind, text = col("kind"), col("text")
    result_json = to_sorted_json(
        role=lit("tool"), tool_call_id=col("call_id"), name=col("tool"), content=text
    )
    non_call_json = when(kind == "result", result_json).when(
        kind == "text", to_sorted_json(role=col("role"), content=text)
    )
    call_json = apply_per_row(
        _serialise_call, "string", "kind", "role", "call_id", "tool", "arguments"
    )
    return events.withColumn("json", non_call_json).withColumn(
        "json", coalesce(_lowercase_unicode_escapes(col("json")), call_json)
    )


def _lowercase_unicode_escapes(json: Column) -> Column:
    """Lowercase the hex digits in Spark's control character escapes, as canonical JSON requires."""
    escapes = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in range(32) if code % 16 > 9
    ]
    # JSON never contains a raw NUL, so it is a safe temporary placeholder for escaped backslashes.
    normalised = json
    for old, new in [("\\\\", "\0"), *escapes, ("\0", "\\\\")]:
        normalised = replace(normalised, lit(old), lit(new))
    return when(json.contains("\\u00"), normalised).otherwise(json)


def _validate_arguments(
    kind: str, arguments: str | None, schema: str | None
) -> tuple[list[str], list[str]]:
    if kind != "call":
        return [], []
    value, references = _parse_arguments(arguments)
    if references is None:
        return [], ["bad_json"]
    try:
        return references, (
            ["unknown_tool"]
            if schema is None
            else list(violations(value, _parse_schema(schema)))
        )
    except (
        ValueError,
        TypeError,
        LookupError,
        AttributeError,
        ArithmeticError,
        RecursionError,
        re.error,
    ):
        return references, ["bad_schema"]


def _parse_schema(schema: str) -> object:
    if schema not in _parsed_schemas:
        if len(_parsed_schemas) == SCHEMA_CACHE_SIZE:
            _parsed_schemas.clear()
        _parsed_schemas[schema] = parse(schema)
    return _parsed_schemas[schema]


def _parse_arguments(arguments: str | None) -> tuple[object, list[str] | None]:
    """Return the parsed value and the call ids it references, or the raw string and ``None`` for invalid JSON."""
    try:
        value = parse("{}" if arguments is None else arguments)
        return value, sorted(set(_iter_references(value)))
    except (ValueError, RecursionError):
        return arguments, None


def _iter_references(value: object) -> Iterator[str]:
    if is_reference(value):
        yield value["$ref"]
    elif isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)


def _serialise_call(
    kind: str,
    role: str | None,
    call_id: str | None,
    tool: str | None,
    arguments: str | None,
) -> str | None:
    if kind != "call":
        return None
    call = {"id": call_id, "name": tool, "arguments": _parse_arguments(arguments)[0]}
    return canonical({"role": role, "tool_call": call})
