"""Chat records of differing layouts turned into one template, with column expressions alone.

Every record is a VARIANT value.  Its nested field paths are hashed into a schema fingerprint, and the
fingerprint picks a declarative mapping to canonical turns.  The template marks turns with control
strings; control strings inside texts are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"

# Field paths of a layout (sorted, items of a list marked []) -> the turns it holds: a list with the
# paths of its items' role and text, or (role, path of its text) pairs.
LAYOUTS = {
    "messages[].content messages[].role": ("messages", "role", "content"),
    "conversations[].from conversations[].value": ("conversations", "from", "value"),
    "turns[].role turns[].text": ("turns", "role", "text"),
    "completion prompt": [("user", "prompt"), ("assistant", "completion")],
    "prompt response": [("user", "prompt"), ("assistant", "response")],
    "instruction output": [("user", "instruction"), ("assistant", "output")],
    "input instruction output": [("system", "instruction"), ("user", "input"), ("assistant", "output")],
    "prompt response system": [("system", "system"), ("user", "prompt"), ("assistant", "response")],
}
# Other names of roles in the wild.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Control strings of common chat templates: an opening character and what follows it.
_CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_OPEN, _CLOSE = "<|turn|>", "<|end|>\n"


def schema_fingerprint(record: Column) -> Column:
    """Hash of the sorted nested field paths of a VARIANT value, whatever the types of its leaves."""
    return F.xxhash64(_shape(F.schema_of_variant(record)))


def _shape(schema: Column) -> Column:
    """The schema of a VARIANT object reduced to names and nesting: ``{messages:[{content,role}]}``."""
    marked = F.regexp_replace(F.regexp_replace(schema, "OBJECT<", "{"), "ARRAY<", "[")
    nested = F.regexp_replace(marked, r"(?<=[ \[])[A-Z][A-Z_]*(\([^)]*\))?(?=[,>]|$)", "")
    return F.regexp_replace(nested, r"[ `:>]", "")


def _layout_shape(paths: str) -> str:
    """The reduced schema of a layout, as ``_shape`` gives it for its records."""
    fields = paths.split(" ")
    if "[]." not in fields[0]:
        return "{" + ",".join(fields)
    top = fields[0].split("[].")[0]
    return "{" + top + "[{" + ",".join(f.split("[].")[1] for f in fields)


def canonical_turns(record: Column) -> Column:
    """The turns of a VARIANT record as an array of ``(role, text)``; null for an unknown layout.

    Null texts become empty, null roles ``user``.
    """
    shape = schema_fingerprint(record)
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        known = F.xxhash64(F.lit(_layout_shape(paths)))
        turns = F.when(shape == known, _mapped(record, mapping)).otherwise(turns)
    return turns


def _mapped(record: Column, mapping: tuple | list) -> Column:
    """The turns that one mapping finds in a record."""
    if isinstance(mapping, list):
        return F.array(*[_turn(F.lit(role), F.variant_get(record, f"$.{path}", "string"))
                         for role, path in mapping])
    top, role, text = mapping
    items = F.variant_get(record, f"$.{top}", f"array<struct<`{role}`: string, `{text}`: string>>")
    return F.transform(items, lambda t: _turn(t[role], t[text]))


def _turn(role: Column, text: Column) -> Column:
    name = F.coalesce(role, F.lit("user"))
    for other, known in ROLES.items():
        name = F.when(F.lower(role) == other, known).otherwise(name)
    return F.struct(name.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    """Add a backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_turns(turns: Column) -> Column:
    """One string for a conversation: each turn as ``<|turn|>role``, a newline, the text, ``<|end|>``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(_OPEN), escape(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(_CLOSE))), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, exactly as they were.

    Roles must not hold a newline.
    """
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1,
                          F.length(p) - F.instr(p, "\n") - len(_CLOSE))).alias("text")))


def loss_text(turns: Column) -> Column:
    """All text that a model is trained to produce: what assistants say, in order."""
    spoken = F.filter(turns, lambda t: t["role"] == "assistant")
    return F.array_join(F.transform(spoken, lambda t: t["text"]), "")


def format_chats(records: DataFrame) -> DataFrame:
    """``(conv_id, formatted, turns)`` for every row of ``records (conv_id, record)``.

    ``turns`` is read back from ``formatted``.  Records of an unknown layout, and null records, give a
    null ``formatted``, so they can be counted and mapped later; so does an empty list of turns, which
    does not tell its layout.  Rows are independent: repeated and null ids are kept.
    """
    formatted = records.select("conv_id", format_turns(canonical_turns(F.col("record"))).alias("formatted"))
    return formatted.withColumn("turns", read_turns(F.col("formatted")))


def turn_rows_to_records(rows: DataFrame) -> DataFrame:
    """``(conv_id, record)`` from rows ``(conv_id, turn, role, text)``, in order of ``turn``.

    Equal turn numbers are ordered by role and text; rows with a null turn number come first.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", F.struct("role", "text").alias("said"))))
    record = F.struct(F.transform(turns, lambda t: F.struct(
        F.coalesce(t["said"]["role"], F.lit("user")).alias("role"),
        F.coalesce(t["said"]["text"], F.lit("")).alias("text"))).alias("turns"))
    return rows.groupBy("conv_id").agg(F.to_variant_object(record).alias("record"))


def conversation_digests(records: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each formatted conversation, all read back from the formatted text.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` covers the text
    under the loss mask.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                F.lit("\n"))), "")
    loss = loss_text(F.col("turns"))
    return format_chats(records).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
