"""Put chats with tool calls into a checked, canonical form."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}
MESSAGE = ("conv_id long, turn long, call long, step int, role string, link string, "
           "errors array<string>, message string")


def canonical(value: object) -> str:
    """JSON with sorted keys, no white space and no escapes that are not needed."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    # Half of a surrogate pair is no character, so it keeps its escape.
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _is(value: object, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def argument_errors(arguments: object, schema: dict | None) -> list[str]:
    """What is wrong with a call's arguments under a JSON schema of an object.

    Understands ``properties`` with a ``type`` (or a list of them) or ``enum``,
    ``required`` and ``additionalProperties: false``.
    """
    if schema is None:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are no object"]
    known = schema.get("properties", {})
    errors = [f"missing {name}" for name in schema.get("required", []) if name not in arguments]
    for name, value in sorted(arguments.items()):
        if name not in known:
            errors += [f"unexpected {name}"] if schema.get("additionalProperties") is False else []
            continue
        kind = known[name].get("type")
        kinds = kind if isinstance(kind, list) else [kind] if kind else []
        if kinds and not any(_is(value, k) for k in kinds):
            errors.append(f"{name} is no {' or '.join(kinds)}")
        elif "enum" in known[name] and value not in known[name]["enum"]:
            errors.append(f"{name} is not allowed")
    return errors


def _parsed(text: str | None) -> object:
    """The value of ``text``; none if it is no JSON, holds a number that JSON
    cannot write, or is nested too deeply to be written again."""
    try:
        value = json.loads(text or "")
        canonical([value])
        return value
    except (ValueError, RecursionError):
        return None


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link results to their calls, order and check them, and write them as JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (structs of ``id``, ``name`` and ``arguments`` as JSON) and
    ``tool_call_id``, set on results. Returns one row per message and per call:

    - ``conv_id``, ``turn``, ``call``, ``step``: ordering a chat by the last
      three puts each call after its message and each result after its call,
      wherever the result stood;
    - ``role``: the message's, or ``call``;
    - ``link``: ``answered`` or ``open`` for calls, ``result``, ``repeated`` (a
      further result of the call) or ``orphan`` for results, else null;
    - ``errors``: of a call's arguments under its tool's schema;
    - ``message``: canonical JSON.

    Of several calls or results with one identifier in a chat the earliest
    counts, and of those in one turn the first by content. Null identifiers
    link nothing. Other columns are ignored.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
                           "tool_calls", "tool_call_id")
    calls = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "called")) \
        .select("conv_id", "turn", (F.col("at") + 1).cast("long").alias("call"), "called.*")
    results = rows.filter("tool_call_id is not null")
    key = [F.col("conv_id"), F.col("id")]
    first_call = calls.filter("id is not null").groupBy(*key).agg(
        F.min(F.struct("turn", "call")).alias("made"))
    first_result = results.groupBy("conv_id", F.col("tool_call_id").alias("id")).agg(
        F.min(F.struct("turn", "text")).alias("given"))
    links = first_call.join(first_result.hint("shuffle_hash"), ["conv_id", "id"], "left")

    linked_calls = calls.join(links.hint("shuffle_hash"), ["conv_id", "id"], "left").select(
        "conv_id", "turn", "call", F.lit(0).alias("step"), F.lit("call").alias("role"),
        F.when(F.col("given").isNotNull() & (F.struct("turn", "call") == F.col("made")), "answered")
        .otherwise("open").alias("link"),
        F.col("arguments").alias("text"), "name", "id")
    linked_results = results.withColumnRenamed("tool_call_id", "id") \
        .join(links.hint("shuffle_hash"), ["conv_id", "id"], "left").select(
            "conv_id", F.coalesce("made.turn", "turn").alias("turn"),
            F.coalesce("made.call", F.lit(0)).alias("call"),
            F.when(F.col("made").isNull(), 0).otherwise(1).alias("step"), "role",
            F.when(F.col("made").isNull(), "orphan")
            .when(F.struct("turn", "text").eqNullSafe(F.col("given")), "result")
            .otherwise("repeated").alias("link"),
            "text", F.lit(None).cast("string").alias("name"), "id")
    plain = rows.filter("tool_call_id is null").select(
        "conv_id", "turn", F.lit(0).cast("long").alias("call"), F.lit(0).alias("step"), "role",
        F.lit(None).cast("string").alias("link"), "text",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, written = [], []
            for row in batch.to_pylist():
                value = {"role": row["role"], "content": row["text"]}
                own: list[str] = []
                if row["role"] == "call" and row["link"] in ("answered", "open"):
                    arguments = _parsed(row["text"])
                    own = argument_errors(arguments, schemas.get(row["name"]))
                    value = {"id": row["id"], "name": row["name"], "arguments": arguments}
                elif row["id"] is not None:
                    value["tool_call_id"] = row["id"]
                errors.append(own)
                written.append(canonical(value))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(errors, pa.list_(pa.string())), pa.array(written, pa.string())],
                [*batch.schema.names[:6], "errors", "message"])
    return plain.unionByName(linked_calls).unionByName(linked_results).mapInArrow(write, MESSAGE)
