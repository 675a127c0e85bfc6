"""Linking tool calls with their results in conversations.

Calls and results are joined by identifier within their conversation. Clients may
number their calls anew each turn, so a result belongs to the latest use of its
identifier. A call
whose arguments refer to another call's result comes after it. Arguments are
validated against the tool's schema, and each exchange is written as canonical
JSON: sorted keys, no spaces, unescaped text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastbook.llm.staging import staged

#: ``{"$result": "<call id>"}`` in arguments stands for the result of another call.
REFERENCE = "$result"
_KINDS = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _encodable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 cannot hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value) -> str:
    """Raises ValueError for numbers that JSON cannot hold."""
    return _encodable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _is_kind(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _KINDS.get(kind, ())) or kind == "integer" and isinstance(value, float) and value.is_integer()


def schema_errors(value, schema: dict, at: str = "") -> list[str]:
    """What ``value`` violates of ``schema``: type, enum, required, properties, additionalProperties and items.

    A reference to another result satisfies any schema.
    """
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{at or '.'}: not of type {' or '.join(kinds)}"]
    errors = [f"{at or '.'}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for k, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{k}]")]
    return errors


def _references(value) -> Iterator[str]:
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            yield str(value[REFERENCE])
        else:
            for v in value.values():
                yield from _references(v)
    elif isinstance(value, list):
        for v in value:
            yield from _references(v)


def _with_use(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """``rows`` (``conv_id``, ``call_id``, ``turn`` and others) with two turns in which calls use the identifier.

    ``use`` is the latest one up to the row's own turn, null if there is none, and ``first_use`` the first of all.
    """
    uses = calls.select("conv_id", "call_id", F.col("call_turn").alias("turn")).dropna().distinct().withColumn("used", F.col("turn"))
    by_id = Window.partitionBy("conv_id", "call_id")
    upto = by_id.orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.withColumn("asks", F.lit(True)).unionByName(uses, allowMissingColumns=True)
    return both.withColumns({"use": F.max("used").over(upto), "first_use": F.min("used").over(by_id)}).filter("asks").drop("asks", "used")


def _steps(calls: DataFrame) -> DataFrame:
    """(call, step): 0 for calls that need no other, else one more than the latest call they need.

    Calls that wait for each other in a circle get none. Takes one round for each step of the longest chain.
    """
    needs = _with_use(calls.select("call", "conv_id", F.col("call_turn").alias("turn"), F.explode("needs").alias("call_id")), calls)
    needs = needs.select("call", "conv_id", "call_id", F.coalesce("use", "first_use").alias("call_turn"))
    # A reference to a call that isn't there doesn't hold a call up.
    needed = calls.select("conv_id", "call_id", "call_turn", F.col("call").alias("needed"))
    needs = staged(needs.join(needed, ["conv_id", "call_id", "call_turn"]).select("call", "needed").distinct(), "needs")
    done = staged(calls.join(needs, "call", "left_anti").select("call", F.lit(0).alias("step")), "steps")
    last, step = done, 0
    while not last.isEmpty():
        step += 1
        # Ready now: some need was met in the last round, and no need is still open.
        touched = needs.join(last.select(F.col("call").alias("needed")), "needed").select("call").distinct()
        waiting = needs.join(touched, "call").join(done.select(F.col("call").alias("needed")), "needed", "left_anti").select("call")
        last = staged(touched.join(waiting, "call", "left_anti").select("call", F.lit(step).alias("step")), "steps")
        done = done.union(last)
    return done


def _with_steps(calls: DataFrame) -> DataFrame:
    """``calls`` with their ``step``. Calls of one turn that share an identifier are needed together and share the step."""
    use = ["conv_id", "call_id", "call_turn"]
    calls = calls.withColumn("alone", F.when(F.greatest(*(F.col(c).isNull() for c in use)), F.col("call")))
    uses = staged(calls.groupBy(*use, "alone").agg(F.min("call").alias("call"), F.array_distinct(F.flatten(F.collect_set("needs"))).alias("needs")), "uses")
    steps = uses.join(_steps(uses), "call").select(*(F.col(c).alias(f"of_{c}") for c in [*use, "alone"]), "step")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*use, "alone"]]
    return calls.join(steps, same, "left").select(*calls.columns, "step").drop("alone")


def _quoted(text: Column) -> Column:
    """``text`` as a JSON string, as :func:`canonical` writes it: escapes of control characters in lower case."""
    quoted = F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    lower = quoted
    for digit in "ABCDEF":
        # An escape begins at a backslash that is not itself escaped.
        lower = F.regexp_replace(lower, rf"(?<!\\)((?:\\\\)*+)\\u00([01]){digit}", rf"$1\\u00$2{digit.lower()}")
    return F.when(quoted.contains("\\u00"), lower).otherwise(quoted)


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call in ``messages``, with its result.

    ``messages`` has ``conv_id``, ``turn``, ``content``, ``tool_calls`` (a JSON array of objects with ``id``, ``name`` and
    ``arguments``, on turns that call tools) and ``tool_call_id`` (on results). ``schemas`` has the argument schema of
    each tool by name.

    Returned: ``conv_id``, ``call_id``, ``name``, ``call_turn``, ``result_turn`` (null if there is no result), ``step``
    (the order in which the conversation's calls can run; null for calls that wait for each other), ``errors`` (of the
    arguments; empty if they are valid) and ``exchange`` (canonical JSON). A call has the first result of its identifier
    from its own turn on and before a later turn uses the identifier again; calls of one turn that share an identifier
    share the result. References mean the latest use of an identifier up to their turn. Calls without identifier,
    conversation or turn have no result. Text that is no JSON is no call; arguments that are no JSON, or are nested
    some hundred levels deep, are an error and stand in the exchange as a string.
    """
    parsed = F.from_json("tool_calls", "array<struct<id:string,name:string,arguments:string>>")
    calls = messages.select("conv_id", F.col("turn").alias("call_turn"), F.explode(parsed).alias("c")).select(
        "conv_id", "call_turn", F.col("c.id").alias("call_id"), F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments")
    ).filter("call_id is not null or name is not null or arguments is not null")

    def validate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needs, errors, texts = [], [], []
            for name, arguments in zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist()):
                try:
                    value = json.loads(arguments or "{}")
                    needed, text = sorted(set(map(_encodable, _references(value)))), canonical(value)
                    wrong = [*map(_encodable, schema_errors(value, schemas[name]))] if name in schemas else ["unknown tool"]
                except (ValueError, RecursionError) as error:
                    needed, text = [], canonical(arguments)
                    wrong = [".: nested too deeply" if isinstance(error, RecursionError) else ".: not JSON"]
                needs.append(needed), errors.append(wrong), texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "call_id", "name", "call_turn")),
                 pa.array(needs, pa.list_(pa.string())), pa.array(errors, pa.list_(pa.string())), pa.array(texts, pa.string())],
                ["conv_id", "call_id", "name", "call_turn", "needs", "errors", "arguments"],
            )

    kind = {f.name: f.dataType.simpleString() for f in messages.schema}
    checked = calls.mapInArrow(
        validate,
        f"conv_id {kind['conv_id']}, call_id string, name string, call_turn {kind['turn']}, needs array<string>, errors array<string>, arguments string",
    )
    checked = staged(checked.withColumn("call", F.monotonically_increasing_id()), "calls")
    results = messages.filter("tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("call_id"), "turn").agg(F.min("content").alias("content"))
    results = _with_use(results, checked).groupBy("conv_id", "call_id", F.col("use").alias("call_turn")).agg(F.min(F.struct("turn", "content")).alias("r"))
    linked = _with_steps(checked).join(results, ["conv_id", "call_id", "call_turn"], "left")
    text = lambda c: F.when(c.isNull(), F.lit("null")).otherwise(_quoted(c))
    exchange = F.concat(
        F.lit('{"arguments":'), "arguments", F.lit(',"id":'), text(F.col("call_id")), F.lit(',"name":'), text(F.col("name")),
        F.lit(',"result":'), text(F.col("r.content")), F.lit("}"),
    )
    return linked.select(
        "conv_id", "call_id", "name", "call_turn", F.col("r.turn").alias("result_turn"), "step", "errors", exchange.alias("exchange")
    )
