"""Conversations with tool calls as canonical JSON, in built-in Spark expressions only.

Calls and results are matched by a hash join on conversation and call id.
Each message has a place that sorts after everything it depends on: a result
stands right behind its call, wherever it was recorded.  Places are computed
row by row, so a conversation of any length is never gathered in one task.
Arguments are checked against the tool's parameters and written with sorted
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_analytics.operators.keys import bounded_broadcast

# Names that Spark gives to the types of JSON values, by the type a parameter declares.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT|DECIMAL\\([0-9]+,0\\)", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments of one call, as a sorted list."""
    kind = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    value = lambda p: F.element_at(arguments, p["name"])
    missing = F.transform(
        F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["name"])),
        lambda p: F.concat(F.lit("missing "), p["name"]),
    )
    wrong = F.transform(
        F.filter(
            parameters,
            lambda p: F.map_contains_key(arguments, p["name"])
            & ~F.rlike(F.schema_of_variant(value(p)), F.concat(F.lit("^("), F.element_at(kind, p["type"]), F.lit(")$"))),
        ),
        lambda p: F.concat(F.lit("type of "), p["name"]),
    )
    known = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(arguments), known), lambda k: F.concat(F.lit("unknown "), k))
    return F.array_sort(F.concat(missing, wrong, unknown))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row of canonical JSON for each message, tool call and tool result.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name and
    arguments as JSON text), tool_call_id (of a result).  ``tools``: name and
    parameters (array of name, type and required).

    Returns conv_id, place (sorts the rows of a conversation), turn, kind
    (message, call or result), call_id, problems and json.  Nothing is left
    out; ``problems`` names what is wrong: an unknown tool, arguments that are
    not a JSON object or break the schema, a call without a result or with the
    id of an earlier call, a result without a call.  Rows with a null turn come
    first, and a null conv_id is a conversation like any other.  Repeated rows are
    kept and share one place.
    """
    # A struct equals another field by field, nulls included, so calls of a null conversation find their results.
    rows = messages.select(F.struct("conv_id").alias("conv_id"), "turn", "role", "text", "tool_calls", "tool_call_id")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    none = F.array().cast("array<string>")
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    content = F.struct(F.col("text").alias("content"), "role")
    plain = rows.where(~is_result).select(
        "conv_id", F.array(turn, F.lit(0), F.lit(-1)).alias("place"), "turn", F.lit("message").alias("kind"),
        F.lit(None).cast("string").alias("call_id"), none.alias("problems"), F.to_json(content).alias("json"),
    )

    calls = rows.where(~is_result).select("conv_id", "turn", turn.alias("at"), F.posexplode("tool_calls").alias("k", "call"))
    calls = calls.select("conv_id", "turn", "at", (F.col("k") + 1).cast("long").alias("k"), "call.id", "call.name", "call.arguments")
    results = rows.where(is_result)
    answered = results.where("tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("id")).count()
    first = calls.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("at", "k")).alias("first"), F.first("name").alias("tool"))
    linked = first.join(answered, ["conv_id", "id"], "left")

    checks = bounded_broadcast(tools.dropDuplicates(["name"]).select("name", "parameters", F.lit(True).alias("known")))
    parsed = F.from_json(F.to_json(F.try_parse_json("arguments")), "map<string,variant>")
    is_object = F.schema_of_variant(F.try_parse_json("arguments")).startswith("OBJECT")
    status = (
        F.when(F.col("known").isNull(), F.array(F.lit("unknown tool")))
        .when(~F.coalesce(is_object, F.lit(False)), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(_problems(parsed, F.col("parameters")))
    )
    own = F.col("first").isNull() | (F.col("first") == F.struct("at", "k"))
    link = F.when(~own, F.array(F.lit("id used before"))).when(F.col("count").isNull(), F.array(F.lit("no result"))).otherwise(none)
    call = F.struct(F.coalesce(F.to_json(F.try_parse_json("arguments")), F.col("arguments")).alias("arguments"), "id", "name")
    called = (
        calls.where("id is not null").join(linked, ["conv_id", "id"])
        .unionByName(calls.where("id is null"), allowMissingColumns=True)
        .join(checks, "name", "left")
        .select(
            "conv_id", F.array("at", "k", F.lit(-1)).alias("place"), "turn", F.lit("call").alias("kind"),
            F.col("id").alias("call_id"), F.concat(status, link).alias("problems"), F.to_json(call).alias("json"),
        )
    )

    reply = F.struct(F.col("text").alias("content"), F.col("tool").alias("name"), "role", "tool_call_id")
    found = results.where("tool_call_id is not null").join(
        linked.select("conv_id", F.col("id").alias("tool_call_id"), "first", "tool"), ["conv_id", "tool_call_id"], "left"
    )
    found = found.unionByName(results.where("tool_call_id is null"), allowMissingColumns=True)
    returned = found.select(
        "conv_id",
        F.when(F.col("first").isNull(), F.array(turn, F.lit(0), F.lit(-1))).otherwise(F.array("first.at", "first.k", turn)).alias("place"),
        "turn", F.lit("result").alias("kind"), F.col("tool_call_id").alias("call_id"),
        F.when(F.col("first").isNull(), F.array(F.lit("no call"))).otherwise(none).alias("problems"), F.to_json(reply).alias("json"),
    )
    return plain.unionByName(called).unionByName(returned).withColumn("conv_id", F.col("conv_id.conv_id"))
