"""Format chats of many layouts for training.

Datasets store chats as prompts with answers, as instructions, or as lists of messages.  The
nested field names of a record, hashed, tell its layout and so the mapping that turns it into a
list of turns.  All turns then get one template:

    <s>role<|>text</s>

Control strings inside a text are escaped with a backslash after their first character, which
``read_turns`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
START, AFTER_ROLE, END = "<s>", "<|>", "</s>"
# The template's own marks, and those that other templates use for instructions.
_CONTROL = r"(/?s>|\|>|/?INST\])"

# A layout's nested field names in alphabetical order, and its turns.  Optional fields make
# layouts of their own.
LAYOUTS = {
    "OBJECT<messages: ARRAY<>>": "array()",
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>":
        "transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'), "
        "m -> struct(m.role as role, m.content as text))",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        "transform(variant_get(record, '$.conversations', 'array<struct<from: string, value: string>>'), "
        "m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, "
        "m.value as text))",
    "OBJECT<completion, prompt>":
        "array(struct('user' as role, variant_get(record, '$.prompt', 'string') as text), "
        "struct('assistant' as role, variant_get(record, '$.completion', 'string') as text))",
    "OBJECT<prompt, response>":
        "array(struct('user' as role, variant_get(record, '$.prompt', 'string') as text), "
        "struct('assistant' as role, variant_get(record, '$.response', 'string') as text))",
    "OBJECT<instruction, output>":
        "array(struct('user' as role, variant_get(record, '$.instruction', 'string') as text), "
        "struct('assistant' as role, variant_get(record, '$.output', 'string') as text))",
    "OBJECT<input, instruction, output>":
        "array(struct('user' as role, concat_ws('\\n', variant_get(record, '$.instruction', 'string'), "
        "nullif(variant_get(record, '$.input', 'string'), '')) as text), "
        "struct('assistant' as role, variant_get(record, '$.output', 'string') as text))",
}


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r"(: )?\b(STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DATE|TIMESTAMP|TIMESTAMP_NTZ|FLOAT"
                            r"|BINARY|VARIANT|UUID|DECIMAL\(\d+,\d+\))(?=[,>]|$)", "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``, a list of (role, text), in place of the variant ``record``.

    A missing role or text is empty.  ``turns`` is null for a null record or an unknown layout, so
    that such rows can be counted or mapped later.
    """
    print_of = F.xxhash64(field_paths(F.col("record")))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(print_of == F.xxhash64(F.lit(paths)), F.expr(mapping).cast(TURNS)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("turns", filled).drop("record")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def format_turns(chats: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_mask`` in place of ``turns``.

    The mask has an entry for each turn: so many characters ``before``, ``learned`` and ``after``.
    Only texts of ``learned_role`` are learned, without the marks around them.
    """
    def entry(turn: Column) -> Column:
        head = F.char_length(turn["role"]) + len(START) + len(AFTER_ROLE)
        text = F.char_length(turn["text"])
        learned = F.when(turn["role"] == learned_role, text).otherwise(0)
        return F.struct(head.alias("before"), learned.alias("learned"), (text - learned + len(END)).alias("after"))

    escaped = F.transform("turns", lambda t: F.struct(_escape(t["role"]).alias("role"), _escape(t["text"]).alias("text")))

    def line(turn: Column) -> Column:
        return F.concat(F.lit(START), turn["role"], F.lit(AFTER_ROLE), turn["text"], F.lit(END))

    return (chats.withColumn("turns", escaped)
            .withColumn("formatted", F.array_join(F.transform("turns", line), ""))
            .withColumn("loss_mask", F.transform("turns", entry)).drop("turns"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that ``format_turns`` wrote."""
    marked = F.split(formatted, END)
    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda t: F.struct(
        _unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), AFTER_ROLE, 1)).alias("role"),
        _unescape(F.substr(t, F.locate(AFTER_ROLE, t) + len(AFTER_ROLE))).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the mask, as it was before escaping."""
    marked = F.split(formatted, END)
    return F.array_join(F.zip_with(F.slice(marked, F.lit(1), F.size(marked) - 1), loss_mask, lambda t, m: _unescape(
        F.substr(t, m["before"] + 1, m["learned"]))), "")


def chats_of_rows(rows: DataFrame) -> DataFrame:
    """One message record for each conversation of ``rows`` (conv_id, turn, role, text).

    Turns stand in order of turn (null first), then role and text; repeated rows stay.  A null
    role or text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(
        t["content"].alias("content"), t["role"].alias("role")))
    return (rows.groupBy("conv_id").agg(messages.alias("messages"))
            .select("conv_id", F.to_variant_object(F.struct("messages")).alias("record")))


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Format the conversations of ``rows`` and digest what the output reads back as."""
    chats = format_turns(canonical_turns(chats_of_rows(rows)))
    back = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
