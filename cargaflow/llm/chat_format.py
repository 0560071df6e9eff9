r"""Chat records of many layouts as one training format, with a mask of the text to learn from.

Each record's nested field names are hashed; the hash selects a mapping from the layouts below, which says where
the turns are. The format marks turns as

    <turn ROLE >
    TEXT
    </turn>

In roles and texts ``\``, ``<`` and ``>`` get a ``\`` before them, so no text can be taken for a mark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, HEAD_END, FOOT = "<turn ", " >\n", "\n</turn>\n"
LEARNT = "assistant"


@dataclass(frozen=True)
class Layout:
    """Nested field names of a record, and where its turns are.

    Either ``messages`` is the path of a list with ``role`` and ``text`` in each message, or ``turns`` lists
    roles with the fields that each one's text is joined from.
    """

    fields: str
    messages: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = [
    Layout("messages[content,role]", messages="messages", role="role", text="content"),
    Layout("messages[role,text]", messages="messages", role="role", text="text"),
    Layout("conversations[from,value]", messages="conversations", role="from", text="value"),
    Layout("completion,prompt", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt,response", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("answer,question", turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction,output", turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("input,instruction,output", turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
]
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
#: Characters of a record up to which its field names are read from the record as it is. A variant holds no text of
#: over 20 million characters and no record of over 128 MB; longer records are read with their texts left out.
VARIANT_CHARS = 16_000_000
#: A text in JSON. Possessive, as Java's other repetitions fill the stack on long texts.
JSON_TEXT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'


def field_names(record: Column) -> Column:
    """The nested field names of a variant in alphabetical order, lists in square brackets: ``messages[content,role]``."""
    names = F.schema_of_variant(record)
    for pattern, plain in ((r": ARRAY<OBJECT<([^<>]*)>>", "[$1]"), (r": ARRAY<VOID>", "[]"), (r": [A-Z]+(\([0-9,]+\))?(?=[,>\]])", ""), (r"^OBJECT<(.*)>$", "$1"), (", ", ",")):
        names = F.regexp_replace(names, pattern, plain)
    return names


def without_texts(record: Column) -> Column:
    """The JSON with every text empty and all field names kept."""
    name, text = rf'("{JSON_TEXT}"\s*+:\s*+)?+', rf'(?:("){JSON_TEXT}(")|(?=[^"]))'
    return F.regexp_replace(record, f"(?s){name}{text}", "$1$2$3")


def record_schema() -> str:
    """Every field that a layout reads, and the record itself if it is broken."""
    lists: dict[str, set[str]] = {}
    for layout in LAYOUTS:
        if layout.messages:
            lists.setdefault(layout.messages, set()).update((layout.role, layout.text))
    texts = sorted({field for layout in LAYOUTS for _, fields in layout.turns for field in fields})
    messages = [f"`{name}` array<struct<{', '.join(f'`{f}`: string' for f in sorted(fields))}>>" for name, fields in lists.items()]
    return ", ".join([*messages, *(f"`{name}` string" for name in texts), "`__broken` string"])


def canonical_turns(record: Column, layout: Layout) -> Column:
    """The parsed record's turns as a list of ``role`` and ``text``, null texts and roles as empty ones."""
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if layout.messages:
        role = lambda m: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), m[layout.role]), m[layout.role])
        return F.transform(record[layout.messages], lambda m: turn(role(m), m[layout.text]))
    text = lambda fields: F.concat_ws("\n", *(F.nullif(record[f], F.lit("")) for f in fields))
    return F.array(*(turn(F.lit(role), text(fields)) for role, fields in layout.turns))


def read_turns(records: DataFrame) -> DataFrame:
    """Adds ``turns`` to records given as JSON in ``record``, by the layout with the same hash of field names.

    Replaces a column of that name; others stay. Null records, broken JSON and records of an unknown layout have
    null turns. A list of no messages has no field names to tell it by and is unknown too.
    """
    short = F.when(F.char_length("record") > VARIANT_CHARS, without_texts(F.col("record"))).otherwise(F.col("record"))
    whole = F.from_json("record", record_schema(), {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": "__broken"})
    parsed = records.withColumns({"__layout": F.xxhash64(field_names(F.try_parse_json(short))), "__record": whole})
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in LAYOUTS:
        turns = F.when(F.col("__layout") == F.xxhash64(F.lit(layout.fields)), canonical_turns(F.col("__record"), layout)).otherwise(turns)
    return parsed.withColumn("turns", F.when(F.col("__record.__broken").isNull(), turns)).drop("__record", "__layout")


def records_of_rows(rows: DataFrame) -> DataFrame:
    """One JSON record for each ``conv_id`` from a table with a row for each ``turn``, in their order.

    Null roles and texts become empty; rows with equal ``turn`` are ordered by role and text; repeated rows stay.
    Other columns are ignored.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.select("conv_id", message.alias("m")).groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m"))
    messages = F.transform("m", lambda m: F.struct(m["text"].alias("content"), m["role"].alias("role")))
    return whole.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def escaped(text: Column) -> Column:
    for char in "\\<>":
        text = F.replace(text, F.lit(char), F.lit("\\" + char))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(records: DataFrame) -> DataFrame:
    """Adds ``formatted``, the training text, and ``mask``, from the records' ``turns``.

    The mask covers the formatted text in runs of ``chars`` code points; ``learn`` marks the assistant's texts.
    Null turns give null results, no turns an empty text. Columns of those names are replaced.
    """
    parts = records.withColumn("__parts", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(HEAD), escaped(t["role"]), F.lit(HEAD_END)).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == LEARNT).alias("learn"))))
    run = lambda text, learn: F.struct(F.char_length(text).alias("chars"), learn.alias("learn"))
    mask = F.flatten(F.transform("__parts", lambda p: F.array(run(p["head"], F.lit(False)), run(p["text"], p["learn"]), run(F.lit(FOOT), F.lit(False)))))
    formatted = F.array_join(F.transform("__parts", lambda p: F.concat(p["head"], p["text"], F.lit(FOOT))), "")
    return parts.withColumns({"formatted": formatted, "mask": mask}).drop("__parts")


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted text, as they were."""
    blocks = F.filter(F.split(formatted, FOOT), lambda b: b != "")
    end = lambda b: F.instr(b, HEAD_END)
    return F.transform(blocks, lambda b: F.struct(
        unescaped(F.substring(b, F.lit(len(HEAD) + 1), end(b) - len(HEAD) - 1)).alias("role"),
        unescaped(F.substring(b, end(b) + len(HEAD_END), F.char_length(b))).alias("text")))


def learnt_text(formatted: str, mask: str) -> Column:
    """All text under the mask, unescaped, nothing between."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))
    cut = lambda s, run: F.when(run["learn"], F.concat(s["text"], F.substring(F.col(formatted), s["at"], run["chars"]))).otherwise(s["text"])
    return unescaped(F.aggregate(mask, start, lambda s, run: F.struct((s["at"] + run["chars"]).alias("at"), cut(s, run).alias("text")), lambda s: s["text"]))


def format_report(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from ``formatted`` and ``mask``."""
    read = formatted.withColumn("__turns", parse_formatted(F.col("formatted"))).withColumn("__learnt", learnt_text("formatted", "mask"))
    turns = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("__turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("__learnt").cast("long").alias("loss_chars"), F.sha2("__learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
