"""Chat records of different layouts as canonical turns, and turns as one training text with a loss mask.

The layout of a record is recognised by a hash of its nested field paths. Each
known layout has a declared mapping to turns of a role and a text. Everything
is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
# Field paths of each known layout, and the SQL that maps `record` (a VARIANT) to turns.
LAYOUTS = {
    ("messages[].content", "messages[].role"): """
        transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'),
                  m -> struct(m.role as role, m.content as text))""",
    ("conversations[].from", "conversations[].value"): """
        transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'),
                  m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role,
                              m.value as text))""",
    ("completion", "prompt"): """
        array(struct('user' as role, variant_get(record, '$.prompt', 'string') as text),
              struct('assistant' as role, variant_get(record, '$.completion', 'string') as text))""",
    ("prompt", "response"): """
        array(struct('user' as role, variant_get(record, '$.prompt', 'string') as text),
              struct('assistant' as role, variant_get(record, '$.response', 'string') as text))""",
    ("instruction", "output"): """
        array(struct('user' as role, variant_get(record, '$.instruction', 'string') as text),
              struct('assistant' as role, variant_get(record, '$.output', 'string') as text))""",
    ("input", "instruction", "output"): """
        array(struct('user' as role, concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'),
                                               nullif(variant_get(record, '$.input', 'string'), '')) as text),
              struct('assistant' as role, variant_get(record, '$.output', 'string') as text))""",
}
TURN, END = "<|turn|>", "<|end|>"


def _field_paths(schema: Column) -> Column:
    """Field paths of a variant's schema text: top-level names, and `name[].field` for lists of objects."""
    lists = r"(\w+): ARRAY<OBJECT<([^<>]*)>>"
    nested = F.transform(
        F.regexp_extract_all(schema, F.lit(lists), F.lit(0)),
        lambda item: F.transform(
            F.regexp_extract_all(F.substring_index(item, "OBJECT<", -1), F.lit(r"(\w+): "), F.lit(1)),
            lambda field: F.concat(F.substring_index(item, ":", 1), F.lit("[]."), field)))
    top = F.regexp_extract_all(F.regexp_replace(schema, lists, ""), F.lit(r"(\w+): "), F.lit(1))
    return F.concat(F.flatten(nested), top)


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """`records` with `turns`, an array of (role, text), read from a VARIANT or JSON text column.

    Fields that no layout uses are ignored. A record of unknown layout, a NULL
    and text that is not JSON have NULL turns. A column `turns` is replaced.
    """
    source = F.col(column)
    record = F.try_parse_json(source) if dict(records.dtypes)[column] == "string" else source
    used = sorted({path for paths in LAYOUTS for path in paths})
    paths = F.array_sort(F.array_intersect(_field_paths(F.schema_of_variant("record")), F.array(*map(F.lit, used))))
    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        known = F.xxhash64(F.lit(",".join(sorted(layout))))
        turns = F.when(F.col("fingerprint") == known, F.expr(mapping).cast(TURNS)).otherwise(turns)
    kept = [c for c in records.columns if c != "turns"]
    packed = records.select(F.struct(*kept).alias("row"), record.alias("record"))
    return packed.withColumn("fingerprint", F.xxhash64(F.array_join(paths, ","))).select(
        *[F.col("row").getField(c).alias(c) for c in kept], turns.alias("turns"))


def escape(text: Column) -> Column:
    """Text in which no template marker can appear; `unescape` gives it back."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_turns(turns: Column) -> Column:
    """Segments (text, loss) whose texts joined are the training text; assistant texts are under the loss.

    NULL roles and texts are empty.
    """
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), F.replace(escape(F.coalesce(t["role"], F.lit(""))), F.lit("\n"), F.lit("&#10;")),
                          F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.coalesce(t["text"], F.lit(""))).alias("text"),
                 F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), "\n", 1), F.lit("&#10;"), F.lit("\n")))
        .alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id of `rows` (conv_id, turn, role, text): `formatted` text and its `segments` with the loss mask.

    Rows are ordered by turn, then role and text; repeated rows are repeated
    turns. Rows without conv_id form one conversation. Other columns are ignored.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))))
    records = rows.groupBy("conv_id").agg(ordered.alias("ordered")).select("conv_id", F.to_variant_object(F.struct(
        F.transform("ordered", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
        .alias("messages"))).alias("record"))
    segments = canonical_turns(records).select("conv_id", format_turns(F.col("turns")).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Counts and digests of the turns and loss texts of every conversation, read back from its formatted text."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    back = format_conversations(rows).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), "formatted")
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
