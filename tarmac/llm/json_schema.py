"""Check JSON values against JSON Schemas with Spark's own functions, and write them in one form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKED = [
    "type", "required", "properties", "additionalProperties", "items", "enum", "const", "minimum", "maximum", "exclusiveMinimum",
    "exclusiveMaximum", "minLength", "maxLength", "pattern", "minItems", "maxItems",
]
#: Keywords that describe a value without limiting it.
DESCRIBING = ["title", "description", "default", "examples", "format", "deprecated", "$schema", "$id", "$comment"]
#: A whole value that stands for another call's result, whose type is unknown.
REFERENCE = r"^\{\{[^{}]+\}\}$"
_TOKEN = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|-'


def canonical(value: Column) -> Column:
    """A variant as JSON with sorted keys and no white space, each number in one form: 100, 100.0 and 1e2 are ``100``.

    Numbers with an exponent are written out if 38 digits, 20 of them after the point, hold them exactly.
    """
    text = F.to_json(value)

    def plain(token: Column) -> Column:
        exact = lambda kind: F.when(token.try_cast("double") == token.try_cast(kind).cast("double"), token.try_cast(kind).cast("string"))
        fraction = F.regexp_replace(exact("decimal(38,20)"), "0+$", "")
        return F.when(token.rlike(r"^-?[0-9].*([eE]|\.0$)"), F.coalesce(exact("decimal(38,0)"), fraction, token)).otherwise(token)

    written_out = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), plain), "")
    return F.when(text.rlike(r"[0-9]E|\.0([^0-9]|$)"), written_out).otherwise(text)


def schema_depth(schemas: DataFrame) -> int:
    """How many levels of values the schemas (a catalogue, in column ``schema``) describe."""
    depth, level = 0, schemas.select("schema").where("schema IS NOT NULL")
    while not level.isEmpty():
        depth += 1
        level = level.select(F.explode(F.concat(
            F.coalesce(F.map_values(_get("schema", "properties", "map<string,variant>")), F.array().cast("array<variant>")),
            F.array(_get("schema", "items", "variant"), _get("schema", "additionalProperties", "variant")),
        )).alias("schema")).where("schema_of_variant(schema) LIKE 'OBJECT%'")
    return depth


def _get(schema: Column | str, keyword: str, kind: str) -> Column:
    return F.try_variant_get(schema, f"$.{keyword}", kind)


def _kind(value: Column) -> Column:
    """The JSON Schema type of a variant; whole numbers are ``integer``."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(number == F.floor(number), "integer").otherwise("number")
    )


def _problems(node: Column) -> Column:
    """What one value breaks of its own schema."""
    path, value, schema, kind = node["path"], node["value"], node["schema"], node["kind"]
    of = F.when(path != "", F.concat(F.lit(" of "), path)).otherwise("")
    inner = lambda name: F.concat(path, F.when(path != "", ".").otherwise(""), name)
    number = F.when(kind.isin("integer", "number"), F.try_variant_get(value, "$", "double"))
    text = F.when(kind == "string", F.try_variant_get(value, "$", "string"))
    size = F.when(kind == "array", F.size(F.try_variant_get(value, "$", "array<variant>")))
    names = F.when(kind == "object", F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")))
    types = F.coalesce(_get(schema, "type", "array<string>"), F.array(_get(schema, "type", "string")))
    fits = F.array_contains(types, kind) | ((kind == "integer") & F.array_contains(types, "number"))
    known = F.coalesce(F.map_keys(_get(schema, "properties", "map<string,variant>")), F.array().cast("array<string>"))
    limit = lambda keyword: _get(schema, keyword, "double")
    broken = {
        "wrong type": ~fits,
        "value not allowed": ~F.exists(_get(schema, "enum", "array<variant>"), lambda v: canonical(v) == canonical(value))
        | (canonical(_get(schema, "const", "variant")) != canonical(value)),
        "too small": (number < limit("minimum")) | (number <= limit("exclusiveMinimum")),
        "too large": (number > limit("maximum")) | (number >= limit("exclusiveMaximum")),
        "wrong length": (F.char_length(text) < limit("minLength")) | (F.char_length(text) > limit("maxLength")) | (size < limit("minItems")) | (size > limit("maxItems")),
        "wrong pattern": ~F.regexp(text, _get(schema, "pattern", "string")),
    }
    lists = [
        F.transform(F.array_except(_get(schema, "required", "array<string>"), names), lambda n: F.concat(F.lit("missing "), inner(n))),
        F.when(~_get(schema, "additionalProperties", "boolean"), F.transform(F.array_except(names, known), lambda n: F.concat(F.lit("unexpected "), inner(n)))),
        F.transform(
            F.array_except(F.map_keys(F.try_variant_get(schema, "$", "map<string,variant>")), F.array(*map(F.lit, CHECKED + DESCRIBING))),
            lambda k: F.concat(F.lit("unsupported keyword "), k, of),
        ),
    ]
    found = F.array_compact(F.array(*(F.when(condition, F.concat(F.lit(name), of)) for name, condition in broken.items())))
    return reduce(F.concat, (F.coalesce(x, F.array().cast("array<string>")) for x in lists), found)


def _children(node: Column) -> Column:
    """The values within an object or array that its schema describes."""
    path, value, schema, kind = node["path"], node["value"], node["schema"], node["kind"]
    own = _get(schema, "properties", "map<string,variant>")
    others = _get(schema, "additionalProperties", "variant")
    fields = F.transform(F.map_entries(F.when(kind == "object", F.try_variant_get(value, "$", "map<string,variant>"))), lambda e: F.struct(
        F.concat(path, F.when(path != "", ".").otherwise(""), e["key"]).alias("path"), e["value"].alias("value"), F.coalesce(own[e["key"]], others).alias("schema"),
    ))
    elements = F.transform(F.when(kind == "array", F.try_variant_get(value, "$", "array<variant>")), lambda v, i: F.struct(
        F.concat(path, F.lit("["), i.cast("string"), F.lit("]")).alias("path"), v.alias("value"), _get(schema, "items", "variant").alias("schema"),
    ))
    return F.filter(F.coalesce(fields, elements, F.array()), lambda n: F.schema_of_variant(n["schema"]).startswith("OBJECT"))


def _checkable(nodes: Column) -> Column:
    """Nodes with the kind of their value, without those that only refer to another result."""
    typed = F.transform(nodes, lambda n: F.struct(n["path"].alias("path"), n["value"].alias("value"), n["schema"].alias("schema"), _kind(n["value"]).alias("kind")))
    return F.filter(typed, lambda n: ~((n["kind"] == "string") & F.try_variant_get(n["value"], "$", "string").rlike(REFERENCE)))


def check_values(rows: DataFrame, depth: int) -> DataFrame:
    """Add ``broken``: what each variant ``value`` breaks of the variant ``schema`` beside it, sorted.

    ``depth`` is that of the schemas. Nothing is reported where either is null.
    Keywords that aren't checked are reported too; patterns are Java's.
    """
    start = F.array(F.struct(F.lit("").alias("path"), "value", "schema"))
    rows = rows.withColumn("_nodes", _checkable(F.when(F.col("value").isNotNull() & F.col("schema").isNotNull(), start).otherwise(F.filter(start, lambda n: F.lit(False)))))
    rows = rows.withColumn("broken", F.array().cast("array<string>"))
    for level in range(depth):
        rows = rows.withColumn("broken", F.concat("broken", F.flatten(F.transform("_nodes", _problems))))
        if level + 1 < depth:
            rows = rows.withColumn("_nodes", _checkable(F.flatten(F.transform("_nodes", _children))))
    return rows.withColumn("broken", F.sort_array("broken")).drop("_nodes")
