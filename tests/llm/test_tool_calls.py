"""Tool calls, their results and the check of their arguments. All calls are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tarmac.llm.json_schema import canonical, check_values, schema_depth
from tarmac.llm.tool_calls import call_levels, link_tool_calls

ADD = ("add", '{"properties":{"x":{"type":"integer"},"y":{"type":"integer"}},"required":["x","y"],"additionalProperties":false}')


def link(spark, calls, results, tools=(ADD,)):
    return link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
        spark.createDataFrame(list(tools), "name string, parameters string"),
    ).collect()


def test_calls_are_linked_levelled_and_checked(spark):
    calls = [(1, 0, "a", "add", '{"y": 2, "x": 1e0}'), (1, 1, "b", "add", '{"x": "{{a}}"}'), (1, 2, "c", "add", "no json"), (1, 3, "d", "add", '{"x":1,"y":1,"z":"{{d}}"}'), (2, 0, "a", None, None), (2, 1, "b", "add", '{"x":"1","y":"{{q}}"}')]
    rows = link(spark, calls, [(1, 5, "a", "3"), (1, 4, "q", "lost")])
    found = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == 7 and found[1, "a"].arguments == '{"x":1,"y":2}' and found[1, "a"].result == "3" and found[1, "a"].problems == []
    assert (found[1, "a"].level, found[1, "b"].level, found[1, "d"].level) == (0, 1, None)
    assert found[1, "b"].problems == ["missing y"] and found[1, "d"].problems == ["unexpected z", "circular use"]
    assert found[1, "c"].problems == ["arguments are not a JSON object"]
    assert found[1, "q"].name is None and found[1, "q"].problems == ["no call"]
    assert found[2, "a"].problems == ["unknown tool", "arguments are not a JSON object"]
    assert found[2, "b"].problems == ["wrong type of x", "unknown call q"] and found[2, "b"].level == 0
    assert json.loads(found[1, "a"].record)["arguments"] == {"x": 1, "y": 2}


def test_no_call_or_result_is_lost(spark):
    good = '{"x":1,"y":1}'
    calls = [(1, 0, "a", "add", good), (1, 0, "a", "add", good), (1, 2, "a", "add", good), (1, 3, None, "add", good), (1, 3, None, "add", good), (None, 1, "a", "add", good)]
    results = [(1, 1, "a", "part 1"), (1, 4, "a", "part 2"), (1, 4, "a", "part 3"), (1, 5, None, "x"), (1, None, None, None)]
    rows = link(spark, calls, results)
    assert sorted((str(r.call_id), str(r.turn), str(r.result), *r.problems) for r in rows) == sorted([
        ("a", "0", "part 1"), ("a", "2", "None", "repeated id"), *[("None", "3", "None", "no id")] * 2, ("a", "1", "None", "no id"),
        ("a", "None", "part 2", "repeated id"), ("a", "None", "part 3", "repeated id"), ("None", "None", "x", "no id"), ("None", "None", "None", "no id"),
    ])
    assert link(spark, [], []) == []


def test_levels_equal_longest_paths(spark):
    uses = {f"c{i}": [f"c{i - 1}"] for i in range(1, 300)}
    uses |= {f"m{i}": [f"m{j}" for j in {i // 2, i - 1, i - 3} if j >= 0] for i in range(1, 12)}
    uses |= {"r0": ["r1"], "r1": ["r2"], "r2": ["r0"], "s": ["r1", "c5"], "t": ["t"], "k0": ["k1", "k2"], "k1": ["k0", "k2"], "k2": ["k0", "k1"], "z": ["c299", "m3"]}

    def level(call, path=()):
        if call in path:
            return None
        below = [level(u, (*path, call)) for u in uses.get(call, [])]
        return None if None in below else max(below, default=-1) + 1

    links = spark.createDataFrame([(7, c, u) for c, used in uses.items() for u in used], "conv_id long, call_id string, used string")
    assert {r.call_id: r.level for r in call_levels(links).collect()} == {c: level(c) for c in uses}


SCHEMA = {
    "type": "object", "title": "a form", "required": ["a"], "additionalProperties": False,
    "properties": {
        "a": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10}, "b": {"type": ["string", "null"], "enum": ["x", "xy", None, 7], "pattern": "^x", "maxLength": 1},
        "c": {"type": "array", "maxItems": 2, "items": {"type": "object", "required": ["k"], "additionalProperties": {"type": "boolean"}, "properties": {"k": {"type": "number", "multipleOf": 2}}}},
    },
}


@pytest.mark.parametrize("value, broken", [
    ('{"a":1}', []), ('{"a":9.0,"b":null}', []), ('{"a":1.5}', ["wrong type of a"]), ('{"a":10}', ["too large of a"]), ('{"a":0}', ["too small of a"]),
    ('{"b":"x","d":1}', ["missing a", "unexpected d"]), ('{"a":1,"b":"xy"}', ["wrong length of b"]), ('{"a":1,"b":"y"}', ["value not allowed of b", "wrong pattern of b"]),
    ('{"a":1,"b":7.0}', ["wrong type of b"]), ('{"a":"{{id}}","b":"x"}', []), ("[1]", ["wrong type"]), (None, []), ("{", []),
    ('{"a":1,"c":[{},{"k":1,"z":1}]}', ["missing c[0].k", "unsupported keyword multipleOf of c[1].k", "wrong type of c[1].z"]), ('{"a":1,"c":[1,2,3]}', ["wrong length of c", "wrong type of c[0]", "wrong type of c[1]", "wrong type of c[2]"]),
])
def test_nested_schema(spark, value, broken):
    rows = spark.createDataFrame([(value, json.dumps(SCHEMA))], "v string, s string").select(F.try_parse_json("v").alias("value"), F.try_parse_json("s").alias("schema"))
    assert check_values(rows, schema_depth(rows)).first().broken == broken


def test_numbers_have_one_form(spark):
    text = '{"b":[100,1e2,100.0,1E+2,-1.5e-3,1e30,1.25E7,-0.0,0.10],"a":"1.0 \\"1e5"}'
    found = spark.createDataFrame([(text,)], "t string").select(canonical(F.try_parse_json("t"))).first()[0]
    assert found == '{"a":"1.0 \\"1e5","b":[100,100,100,100,-0.0015,1000000000000000000000000000000,12500000,0,0.1]}'
