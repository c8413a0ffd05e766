"""Link the tool calls of conversations with their results.

Calls and results are joined by conversation and call id. An argument may use
the result of another call as ``{{id}}``; calls are levelled so that each comes
after all calls it uses. Arguments are checked against the tool's JSON Schema
and everything is written as canonical JSON: sorted keys, no white space, one
form of each number.

Everything here runs as Spark's own DataFrame functions.

Edge cases: every call and result is in the output. A result without a call and
a call without a result have nulls in place of the other. Of several calls or
results with one id the earliest are linked; the others, and all without an id,
are rows of their own that ``problems`` marks, without a level. Rows that repeat
exactly under one id count once. Calls that use each other in a circle, and
calls that need them, have no level. Arguments that are not JSON are reported
and kept as null; a reference to an unknown call is reported and does not delay
the call. An argument that is nothing but a reference may have any type. Empty
tables give an empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.json_schema import canonical, check_values, schema_depth
from tarmac.operators.joins import join_small
from tarmac.storage import write_table

KEY = ["conv_id", "call_id"]
#: The level of calls that can never run.
NEVER = 1 << 40


def call_levels(links: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of calls that use others: one more than the highest level used, null in circles.

    ``links`` has a row (conv_id, call_id, used) for each call used, which
    exists. Each round, a call that waits for a single other one hands that on
    to the calls waiting for it, so a chain of n calls takes about log2(n)
    rounds. Calls that wait for several take a round for each level of these.
    """
    waits = F.collect_set(F.struct("used", F.lit(1).alias("steps")))
    calls = write_table(links.groupBy(*KEY).agg(F.lit(0).cast("long").alias("level"), waits.alias("waits"), F.lit(True).alias("changed")), "call-levels")
    n = calls.count()
    while not calls.where("changed").isEmpty():
        found = calls.select("conv_id", F.col("call_id").alias("used"), F.col("level").alias("_level"), F.col("waits").alias("_waits"))
        steps = calls.select(*KEY, "level", F.expr("inline_outer(waits)")).join(found, ["conv_id", "used"], "left")
        behind, onward = F.coalesce(F.size("_waits"), F.lit(0)), F.get("_waits", F.lit(0))
        # More steps than calls: the way leads round in a circle.
        circle = (behind == 1) & (F.col("steps") + onward["steps"] > n)
        level = F.when(circle, NEVER).otherwise(F.greatest("level", F.coalesce("_level", F.lit(0)) + F.coalesce("steps", F.lit(0))))
        wait = (
            F.when(circle | (behind == 0), None).when(behind == 1, F.struct(onward["used"].alias("used"), (F.col("steps") + onward["steps"]).alias("steps")))
            .otherwise(F.struct("used", "steps"))
        )
        calls = steps.select(*KEY, level.alias("level"), wait.alias("wait"), (F.col("used").isNotNull() & (behind < 2)).alias("changed"))
        calls = calls.groupBy(*KEY).agg(F.max("level").alias("level"), F.collect_set("wait").alias("waits"), F.max("changed").alias("changed"))
        longest = F.filter("waits", lambda w: ~F.exists("waits", lambda v: (v["used"] == w["used"]) & (v["steps"] > w["steps"])))
        stuck = F.col("level") >= NEVER
        calls = write_table(calls.withColumn("waits", F.when(stuck, F.slice("waits", 1, 0)).otherwise(longest)), "call-levels")
    return calls.select(*KEY, F.when((F.size("waits") == 0) & (F.col("level") < NEVER), F.col("level").cast("int")).alias("level"))


def _earliest(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The earliest row of each id, and all others with the ``problem`` that sets them apart."""
    rows = rows.select(*KEY, "turn", F.xxhash64(*columns).alias("_hash"), *columns)
    named = rows.where("call_id IS NOT NULL AND conv_id IS NOT NULL")
    first = named.groupBy(*KEY).agg(F.min(F.struct("turn", "_hash", *columns)).alias("own")).select(*KEY, "own.*").drop("_hash")
    order = F.struct("turn", "_hash")
    repeated = named.groupBy(*KEY).agg(F.min(order).alias("_first"), F.max(order).alias("_last")).where("NOT _first <=> _last").drop("_last")
    later = join_small(named, write_table(repeated, "repeated-ids"), KEY).where(~F.col("_first").eqNullSafe(order)).drop("_first").distinct()
    unnamed = rows.where("call_id IS NULL OR conv_id IS NULL")
    others = later.withColumn("problem", F.lit("repeated id")).unionByName(unnamed.withColumn("problem", F.lit("no id")))
    return first, others.drop("_hash")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or unmatched result, with its canonical JSON.

    calls    (conv_id, turn, call_id, name, arguments as JSON text)
    results  (conv_id, turn, call_id, content)
    tools    (name, parameters as JSON Schema text); a call of another tool is reported

    Returns (conv_id, call_id, level, turn, name, arguments, result_turn,
    result, problems, record). Order by level, then turn, to replay a
    conversation's calls.
    """
    none = F.array().cast("array<string>")
    calls, other_calls = _earliest(calls, "name", "arguments")
    results, other_results = _earliest(results, "content")
    calls = write_table(calls, "calls")
    uses = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r"\{\{([^{}]+)\}\}"), F.lit(1)))
    known = calls.select("conv_id", F.col("call_id").alias("used"), F.lit(True).alias("found"))
    links = write_table(calls.select(*KEY, F.explode(uses).alias("used")).join(known, ["conv_id", "used"], "left"), "call-uses")
    levels = call_levels(links.where("found").drop("found")).withColumn("waited", F.lit(True))
    lost = links.where("found IS NULL").groupBy(*KEY).agg(F.sort_array(F.collect_set(F.concat(F.lit("unknown call "), "used"))).alias("lost"))
    # A tool's schema is one row of a small catalogue; Spark broadcasts it if it is small.
    tools = tools.groupBy("name").agg(F.min("parameters").alias("parameters")).select("name", F.try_parse_json("parameters").alias("schema"), F.lit(True).alias("listed"))
    depth = schema_depth(tools)

    def checked(rows: DataFrame) -> DataFrame:
        rows = check_values(rows.join(tools, "name", "left").withColumn("value", F.try_parse_json("arguments")), depth)
        is_object = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False))
        problems = F.concat(
            F.when(F.col("listed").isNull(), F.array(F.lit("unknown tool"))).otherwise(none),
            F.when(~is_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(F.col("broken")), "more",
        )
        return rows.select(*KEY, "level", "turn", "name", canonical(F.col("value")).alias("arguments"), problems.alias("problems"))

    level = F.when(F.col("waited").isNull(), 0).otherwise(F.col("level"))
    more = F.concat(F.when(level.isNull(), F.array(F.lit("circular use"))).otherwise(none), F.coalesce("lost", none))
    own = checked(calls.join(levels, KEY, "left").join(lost, KEY, "left").withColumns({"level": level, "more": more}))
    results = results.select(*KEY, F.col("turn").alias("result_turn"), F.col("content").alias("result"))
    linked = own.join(results.hint("shuffle_hash"), KEY, "full").withColumn("problems", F.coalesce("problems", F.array(F.lit("no call"))))
    apart = checked(other_calls.withColumns({"level": F.lit(None).cast("int"), "more": F.array("problem")}))
    lone = other_results.select(*KEY, F.col("turn").alias("result_turn"), F.col("content").alias("result"), F.array("problem").alias("problems"))
    linked = linked.unionByName(apart, allowMissingColumns=True).unionByName(lone, allowMissingColumns=True)
    # Keys in alphabetical order; the arguments are canonical JSON already and go in as a value.
    record = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), "call_id", "conv_id", "level", "name", "problems", "result"))
    return linked.select(*KEY, "level", "turn", "name", "arguments", "result_turn", "result", "problems", record.alias("record"))
