"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results meet in a join on conversation and identifier. A call may use the result of an
earlier one; its level is the length of that chain, found by pointer doubling in about log(length)
joins, and ordering by level and turn puts every call behind what it needs. Arguments are held
against the parameters that the tool declares. No conversation is gathered into one row or task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_KEY = ["conv_id", "call_id"]
#: JSON type of a value by the SQL type that Spark finds in it.
_TYPES = (("BIGINT", "integer"), ("DECIMAL", "number"), ("DOUBLE", "number"), ("FLOAT", "number"), ("STRING", "string"),
          ("BOOLEAN", "boolean"), ("ARRAY", "array"), ("OBJECT", "object"), ("VOID", "null"))


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of every call: how many calls it depends on, one through another.

    ``calls`` has one row per call and its ``needs``, the identifier of a call in the same
    conversation or null. An identifier that doesn't exist counts as none. Calls that need each
    other in a circle, and those behind them, get a null level.
    """
    heads = calls.select("conv_id", F.col("call_id").alias("needs"))
    links = (calls.where("needs is not null").select(*_KEY, "needs").join(heads, ["conv_id", "needs"], "left_semi")
             .select(*_KEY, "needs", F.lit(1).cast("long").alias("level")).checkpoint(eager=True))
    rounds = math.ceil(math.log2(links.count() + 1)) + 1
    for _ in range(rounds):
        if links.where("needs is not null").isEmpty():
            break
        ahead = links.select("conv_id", F.col("call_id").alias("needs"), F.col("needs").alias("_next"), F.col("level").alias("_more"))
        links = (links.join(ahead, ["conv_id", "needs"], "left")
                 .select(*_KEY, F.col("_next").alias("needs"), (F.col("level") + F.coalesce("_more", F.lit(0))).alias("level"))
                 .checkpoint(eager=True))
    found = links.select(*_KEY, F.when(F.col("needs").isNull(), F.col("level")).otherwise(-1).alias("level"))
    return (calls.select(*_KEY).join(found, _KEY, "left")
            .select(*_KEY, F.nullif(F.coalesce("level", F.lit(0)), F.lit(-1)).alias("level")))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed ``arguments`` (a map of variants) under a tool's ``parameters``.

    ``parameters`` is an array of ``name``, ``type`` and ``required``; null means an unknown tool.
    """
    def kind(value: Column) -> Column:
        found = F.schema_of_variant(value)
        name = F.lit("null")
        for prefix, json_type in _TYPES:
            name = F.when(found.startswith(prefix), json_type).otherwise(name)
        return name

    def problem(p: Column) -> Column:
        value = F.element_at(arguments, p["name"])
        wrong = (kind(value) != p["type"]) & ~((p["type"] == "number") & (kind(value) == "integer"))
        return (F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["name"]))
                .when(value.isNotNull() & wrong, F.concat(p["name"], F.lit(" is no "), p["type"])))

    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"]))
    return (F.when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
            .when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.concat(F.filter(F.transform(parameters, problem), lambda x: x.isNotNull()),
                                F.transform(F.array_sort(unknown), lambda n: F.concat(F.lit("unknown "), n)))))


def _in_turn_order(*order: str) -> WindowSpec:
    """All rows of an identifier up to the current one."""
    return Window.partitionBy(*_KEY).orderBy("turn", "kind", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def number_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls (``kind`` 0) and results (1) with the number ``use`` of the call that they belong to.

    Chats may use an identifier again. Its calls are then numbered from 1 by turn, and a result belongs
    to the last call before it, or to the first one when there is none before it.
    """
    known = lambda rows: rows.where("conv_id is not null and call_id is not null")
    text = lambda value: F.lit(value).cast("string")
    events = (known(calls).select(*_KEY, "turn", F.lit(0).alias("kind"), "tool", "arguments", "needs", text(None).alias("content"))
              .union(known(results).select(*_KEY, "turn", F.lit(1), text(None), text(None), text(None), "content")))
    so_far = _in_turn_order("tool", "arguments", "needs", "content")
    use = F.greatest(F.sum(1 - F.col("kind")).over(so_far), F.lit(1))
    return events.withColumn("use", use)


def _needed_uses(calls: DataFrame) -> DataFrame:
    """``conv_id``, the call as ``call_id`` and the call that it ``needs``, both as identifier and use.

    The last use of the needed identifier up to the call's own turn is meant, or its first one.
    """
    whole = lambda name, use: F.struct(F.col(name).alias("id"), F.col(use).alias("use"))
    own = calls.withColumn("own", whole("call_id", "use"))
    none = F.lit(None).cast(own.schema["own"].dataType)
    asks = own.where("needs is not null").select("conv_id", F.col("needs").alias("call_id"), "turn", F.lit(1).alias("kind"), "own")
    both = own.select(*_KEY, "turn", F.lit(0).alias("kind"), none.alias("own")).union(asks)
    found = (both.withColumn("use", F.greatest(F.sum(1 - F.col("kind")).over(_in_turn_order("own")), F.lit(1)))
             .where("kind = 1").select("conv_id", F.col("own").alias("call_id"), whole("call_id", "use").alias("needs")))
    return found.union(own.where("needs is null").select("conv_id", "own", none))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and result, with level, problems and canonical JSON.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text), ``needs``.
    ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``. ``tools``: ``tool``, ``parameters``.
    A repeated identifier stands for another call each time (see ``number_calls``), told apart by
    ``use``. A call with several results has a row for each, a call without any has one. Results without
    a call come out with a null ``tool`` and a problem. Rows without conversation or identifier can't be
    linked and are left out.
    The JSON has sorted keys at every depth and no blanks; a reader orders it by ``level``, ``turn``.
    """
    key = [*_KEY, "use"]
    events = number_calls(calls, results).checkpoint(eager=True)
    asked = events.where("kind = 0").select(*key, "turn", "tool", "arguments", "needs")
    levels = call_levels(_needed_uses(asked).checkpoint(eager=True)).select("conv_id", "call_id.*", "level").toDF(*key, "level")
    order = Window.partitionBy(*key).orderBy("turn", "content")
    answers = events.where("kind = 1").select(*key, F.col("turn").alias("result_turn"), "content",
                                              F.row_number().over(order).alias("answer"))
    # Read as the only element of a list, so that text behind the object is an error too.
    listed = F.try_parse_json(F.concat(F.lit("["), "arguments", F.lit("]")))
    parsed = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))
    # Only an object has named arguments.
    named = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed).cast("map<string,variant>")
    linked = (asked.join(levels, key).join(answers, key, "full_outer")
              .join(tools.select("tool", "parameters"), "tool", "left")
              .withColumn("parsed", parsed).withColumn("named", named))
    extra = F.array_compact(F.array(
        F.when(F.col("level").isNull(), "needs itself"), F.when(F.col("answer").isNull(), "no result"),
        F.when(F.col("result_turn") < F.col("turn"), "result before call"), F.when(F.col("answer") > 1, "repeated result")))
    problems = F.when(F.col("turn").isNull(), F.array(F.lit("result without call"))).otherwise(
        F.concat(argument_problems(F.col("named"), F.col("parameters")), extra))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                                 F.col("content").alias("result")))
    return linked.select(*key, "tool", "level", "turn", "result_turn", problems.alias("problems"), message.alias("message"))
