"""Tests for tool call linking and validation. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest

from foreshock.llm.json_values import canonical, parse, violations
from foreshock.llm.tool_calls import link_tool_calls
from tests.llm.corpus import frame, with_conflicting_columns

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = [
    ("add", '{"properties": {"n": {"type": "integer"}}, "required": ["n"]}'),
    ("any", None),
    ("broken", "[1]"),
    ("endless", '{"pattern": "a{99999999999}"}'),
    (None, "{}"),
]


def call(call_id: str, *dependencies: str) -> tuple:
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$ref": dep} for dep in dependencies]}),
    )


def collect_linked_calls(
    spark, messages: list[tuple], tools: list[tuple] = TOOLS
) -> list:
    messages_df = with_conflicting_columns(frame(spark, MESSAGES_SCHEMA, messages))
    return (
        link_tool_calls(
            messages_df, frame(spark, "name string, parameters string", tools)
        )
        .orderBy("conv_id", "position")
        .collect()
    )


def link_in_turn(messages: list[tuple]) -> list[tuple]:
    """Return the expected (JSON, problems) pairs for one conversation, using a linear search for each event.

    Assumes there are no dependency cycles or duplicate turn numbers.
    """
    events = []
    for _, _, role, text, calls, tool_call_id in sorted(
        messages, key=lambda message: message[1]
    ):
        if tool_call_id or text is not None or not calls:
            events.append(
                ("result", tool_call_id, text) if tool_call_id else ("text", role, text)
            )
        events += [
            ("call", call_id, json.loads(arguments))
            for call_id, _, arguments in calls or []
        ]

    def find_first(kind: str, call_id: str) -> int | None:
        return next(
            (i for i, event in enumerate(events) if event[:2] == (kind, call_id)), None
        )

    def get_dependencies(i: int) -> list[int | None]:
        return (
            [find_first("call", dep["$ref"]) for dep in events[i][2]["inputs"]]
            if events[i][0] == "call"
            else []
        )

    def get_anchor_and_depth(i: int) -> tuple[int, int]:
        upstream = [
            get_anchor_and_depth(dep) for dep in get_dependencies(i) if dep is not None
        ]
        return max([(i, 0), *[(anchor, depth + 1) for anchor, depth in upstream]])

    linked_events = []
    for i, (kind, name, content) in enumerate(events):
        call_idx = find_first("call", name)
        result_idx = find_first("result", name)
        sort_idx = call_idx if i == result_idx and call_idx is not None else i
        message = {
            "text": {"role": name, "content": content},
            "call": {
                "role": "assistant",
                "tool_call": {"id": name, "name": "any", "arguments": content},
            },
            "result": dict(
                role="tool",
                tool_call_id=name,
                name=None if call_idx is None else "any",
                content=content,
            ),
        }[kind]
        errors = {
            "repeated_id": kind != "text" and i != find_first(kind, name),
            "no_result": kind == "call" and result_idx is None,
            "no_call": kind == "result" and call_idx is None,
            "unknown_reference": None in get_dependencies(i),
        }
        serialized = json.dumps(
            message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        linked_events.append(
            (
                get_anchor_and_depth(sort_idx),
                sort_idx,
                kind,
                serialized,
                [code for code in errors if errors[code]],
            )
        )
    return [event[-2:] for event in sorted(linked_events)]


def test_out_of_order_and_corrupt_logs_match_sequential_reference(as_if_large):
    rng, conversations = random.Random(1), []
    texts = [
        None,
        "",
        "".join(map(chr, range(160))),
        "\\u001F \\\x1f \\\\\x0b",
        "é😀\u2028\uffff</a>",
    ]
    for conv_id in range(40):
        call_ids, log = [f"c{i}" for i in range(rng.randint(1, 9))], [
            ("user", rng.choice(texts), None, None)
        ]
        for i, call_id in enumerate(call_ids):
            tool_calls = [
                call(
                    call_id,
                    *rng.choices([*call_ids[:i] * 4, "absent"], k=rng.randint(0, 2)),
                )
            ]
            log += [("assistant", rng.choice(texts), tool_calls, None)] * rng.choice(
                [0, 1, 1, 1, 1, 1, 2]
            )
            log += [("tool", rng.choice(texts), None, call_id)] * rng.choice(
                [0, 1, 1, 1, 1, 1, 2]
            )
        conversations.append(
            [
                (conv_id, turn, *entry)
                for turn, entry in enumerate(rng.sample(log, len(log)))
            ]
        )

    expected = [
        (conv_id, position, *event, not any(problems for _, problems in events))
        for conv_id, events in enumerate(map(link_in_turn, conversations))
        for position, event in enumerate(events)
    ]
    rows = collect_linked_calls(
        as_if_large, [message for messages in conversations for message in messages]
    )
    assert [
        (row.conv_id, row.position, row.json, row.problems, row.sound) for row in rows
    ] == expected


def test_results_follow_their_calls_in_canonical_json(small):
    messages = [
        (1, 0, "user", 'Add "é"\n'),
        (1, 1, "tool", "early", None, "b"),
        (
            1,
            2,
            "assistant",
            "On it.",
            [
                ("b", "add", '{"n": {"$ref": "a"}}'),
                ("a", "add", '{ "z": [1.50, "\\u00e9"], "n": 2.0 }'),
            ],
        ),
        (1, 3, "assistant", "Done."),
        (1, 4, "tool", "late", None, "a"),
    ]
    rows = collect_linked_calls(small, messages * 2)
    assert [row.json for row in rows] == [
        '{"content":"Add \\"é\\"\\n","role":"user"}',
        '{"content":"On it.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"n":2,"z":[1.5,"é"]},"id":"a","name":"add"}}',
        '{"content":"late","name":"add","role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":{"arguments":{"n":{"$ref":"a"}},"id":"b","name":"add"}}',
        '{"content":"early","name":"add","role":"tool","tool_call_id":"b"}',
        '{"content":"Done.","role":"assistant"}',
    ]
    assert [(row.position, row.problems, row.sound) for row in rows] == [
        (i, [], True) for i in range(7)
    ]


def test_sorts_long_out_of_order_conversation_topologically(as_if_large):
    rng = random.Random(1)
    deps_by_call = {
        f"c{i}": [f"c{dep}" for dep in {0, i - 1, rng.randrange(i)}] if i else []
        for i in range(300)
    }
    messages = [
        (
            1,
            i + rng.randint(-2, 2),
            "assistant",
            None,
            [call(call_id, *deps_by_call[call_id])],
        )
        for i, call_id in enumerate(deps_by_call)
    ]
    messages += [
        (1, rng.randrange(300), "tool", "ok", None, call_id) for call_id in deps_by_call
    ]
    rows = collect_linked_calls(as_if_large, messages)
    positions = {(row.kind, row.call_id): row.position for row in rows}
    assert sorted(positions.values()) == list(range(600)) and all(
        row.sound for row in rows
    )
    for call_id, deps in deps_by_call.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dep] < positions["call", call_id] for dep in deps
        )


def test_reports_all_validation_errors_without_dropping_rows(small):
    def build_calls_with_results(conv_id: int, *calls: tuple) -> list[tuple]:
        return [
            (conv_id, 0, "assistant", None, list(calls)),
            *[(conv_id, 1, "tool", "ok", None, tool_call[0]) for tool_call in calls],
        ]

    messages = [
        *build_calls_with_results(
            1,
            ("a", "add", '{"n": "2"}'),
            ("b", "add", None),
            ("c", "add", '{"n": '),
            ("d", "nope", "{}"),
            ("e", "broken", "{}"),
            ("f", "endless", '"a"'),
        ),
        *build_calls_with_results(
            2,
            call("a", "b"),
            call("b", "a", "z"),
            call("s", "s"),
            call("u", "unknown"),
            call("z"),
        ),
        (3, 0, "assistant", None, [call("a"), call("a"), None]),
        (4, 0, "tool", "answers another conversation", None, "a"),
        (4, 1, "tool", "again", None, "a"),
        (None, None, None, None),
        (None, 7, "user", "x" * 500_000, []),
    ]
    rows = collect_linked_calls(small, messages)
    assert [
        (row.conv_id, row.call_id, row.problems) for row in rows if row.problems
    ] == [
        (1, "a", ["$.n: type"]),
        (1, "b", ["$.n: required"]),
        (1, "c", ["bad_json"]),
        (1, "d", ["unknown_tool"]),
        (1, "e", ["bad_schema"]),
        (1, "f", ["bad_schema"]),
        (2, "s", ["cycle"]),
        (2, "u", ["unknown_reference"]),
        (2, "a", ["cycle"]),
        (2, "b", ["cycle"]),
        (3, "a", ["no_result"]),
        (3, "a", ["repeated_id", "no_result"]),
        (3, None, ["missing_id", "no_result", "unknown_tool"]),
        (4, "a", ["no_call"]),
        (4, "a", ["repeated_id", "no_call"]),
    ]
    assert len(rows) == 29 and {row.conv_id for row in rows if row.sound} == {None}
    assert [json.loads(row.json) for row in rows[:2]] == [
        {"role": "user", "content": "x" * 500_000},
        {"role": None, "content": None},
    ]


def test_reports_invalid_or_unsupported_schemas(small):
    schemas = [
        {"$ref": "#"},
        {"$ref": "#/$defs/absent"},
        {"$ref": "other.json"},
        {"multipleOf": 0},
    ]
    schemas.append({"not": {"unevaluatedProperties": False}})
    tools = [(f"tool{i}", json.dumps(schema)) for i, schema in enumerate(schemas)]
    rows = collect_linked_calls(
        small,
        [(1, 0, "assistant", None, [(name, name, "1") for name, _ in tools])],
        tools,
    )
    assert [row.problems for row in rows] == [["no_result", "bad_schema"]] * len(
        schemas
    )


def test_text_is_shuffled_once_and_never_passed_to_python_udfs(as_if_large, capsys):
    messages = frame(as_if_large, MESSAGES_SCHEMA, [(1, 0, "user", "Hello.")])
    link_tool_calls(
        messages, frame(as_if_large, "name string, parameters string", TOOLS)
    ).explain("formatted")
    plan = capsys.readouterr().out
    udf_inputs = re.findall(r"\) ArrowEvalPython\n.*\nArguments: (.*)", plan)
    assert udf_inputs and not any("text#" in arguments for arguments in udf_inputs)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum("text#" in columns or "first#" in columns for columns in shuffle_inputs)
        == 1
    )


def test_empty_tables(small):
    assert collect_linked_calls(small, [], []) == []


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": ["integer", "null"]}, ["$: type"]),
        (True, {"enum": [1]}, ["$: enum"]),
        (
            {"card": 1},
            {"dependentRequired": {"card": ["expiry"], "iban": ["bic"]}},
            ["$.expiry: required"],
        ),
        (
            {"a": 1},
            {"dependentSchemas": {"a": {"minProperties": 2}, "b": False}},
            ["$: minProperties"],
        ),
        (
            {"ok": 1, "too long": 2},
            {"propertyNames": {"maxLength": 2}},
            ["$.too long: propertyNames"],
        ),
        ([1, "a"], {"contains": {"type": "string"}, "minContains": 2}, ["$: contains"]),
        (
            5,
            {"type": "number", "minimum": 5, "exclusiveMaximum": 5, "minLength": 9},
            ["$: exclusiveMaximum"],
        ),
        (
            ["ab", "ab"],
            {"uniqueItems": True, "items": {"pattern": "^a", "maxLength": 2}},
            ["$: uniqueItems"],
        ),
        (
            {"a": [1, "x"], "b": 0},
            {
                "properties": {"a": {"items": {"const": 1}}},
                "additionalProperties": False,
            },
            ["$.a[1]: enum", "$.b: not allowed"],
        ),
        (
            1,
            {
                "anyOf": [{"type": "string"}, {}],
                "oneOf": [{"minimum": 0}, {"maximum": 2}],
            },
            ["$: oneOf"],
        ),
        ([0.3, 0.35], {"items": {"multipleOf": 0.1}}, ["$[1]: multipleOf"]),
        (
            [1, 2, 3],
            {"prefixItems": [{}, {"type": "string"}], "items": False},
            ["$[1]: type", "$[2]: not allowed"],
        ),
        (
            {"x-a": 1, "x-b": "", "y": 1},
            {
                "patternProperties": {"^x-": {"type": "integer"}},
                "additionalProperties": False,
                "maxProperties": 2,
            },
            ["$: maxProperties", "$.x-b: type", "$.y: not allowed"],
        ),
        (
            [1, "a", 7],
            {
                "items": {
                    "if": {"type": "integer"},
                    "then": {"minimum": 5},
                    "else": {"not": {"const": "a"}},
                }
            },
            ["$[0]: minimum", "$[1]: not"],
        ),
        (
            {"n": 1, "next": {"n": "2"}},
            {
                "$defs": {"a/b": {"type": "integer"}},
                "properties": {"n": {"$ref": "#/$defs/a~1b"}, "next": {"$ref": "#"}},
            },
            ["$.next.n: type"],
        ),
    ],
)
def test_reports_schema_violations(value, schema, broken):
    assert list(violations(value, schema)) == broken


@pytest.mark.parametrize(
    "text", ['{"a": 1, "a": 2}', "NaN", "1e999", '"\\ud800"', "{} {}", ""]
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("text", "spelling"),
    [
        ("1e23", "1" + "0" * 23),
        ("9007199254740993.0", "9007199254740993"),
        (f"0.1{'0' * 40}100", f"0.1{'0' * 40}1"),
        ("-25E-1000", "-2.5e-999"),
    ],
)
def test_canonical_json_preserves_numeric_precision(text, spelling):
    assert canonical(parse(text)) == canonical(parse(spelling)) == spelling


def test_equal_values_have_same_canonical_form():
    assert (
        canonical(parse('{"b": 1e2, "a": [-0.0, "\\/"]}'))
        == canonical(parse('{"a":[0,"/"],\n"b":100}'))
        == '{"a":[0,"/"],"b":100}'
    )
