"""Bring chat records of different layouts into canonical turns and format them for training.

A record is one JSON document. Its fingerprint is the hash of its sorted nested field paths, such as
``messages[].content``. The fingerprint picks a declared layout, which says where the turns are, so
sources with prompt, instruction or message layouts can lie mixed in one table.

Formatting marks every turn and its parts with control strings. Where a text holds such a control
string itself, or one of other common templates, a backslash goes inside it; reading back removes
exactly that backslash, so any text survives. ``loss_spans`` are the code point ranges of the trained
role's texts.

All steps are column expressions.

Defined cases: null roles and texts count as empty; a record of unknown layout, or that is no JSON
object, gets null turns and a null layout; a record without turns is formatted as an empty text;
repeated rows stay, as repeated turns; turns with equal numbers are ordered by role and text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# An opening bracket, any backslashes, and the rest of a control string: <|, <s>, </s>, [INST], [/INST].
_PLAIN = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?INST\])"
TURNS_TYPE = "array<struct<role:string,text:string>>"
# Without this, a record with a string of over 20 million characters reads as null.
JSON_OPTIONS = {"maxStringLen": str((1 << 31) - 1)}


@dataclass(frozen=True)
class Layout:
    """Where one layout keeps its turns.

    ``turns`` is a SQL expression of type array<struct<role,text>> over ``r``, the record parsed by
    ``schema``. ``optional`` paths may be missing from a record.
    """

    name: str
    schema: str
    required: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()

    def path_lists(self) -> list[str]:
        """Every list of field paths that a record of this layout can have."""
        picks = [c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n)]
        return [",".join(sorted({*self.required, *pick})) for pick in picks]


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


LAYOUTS = (
    Layout(
        "messages",
        "messages array<struct<role:string,content:string>>",
        ("messages[].role", "messages[].content"),
        f"transform(r.messages, m -> {_turn('m.role', 'm.content')})",
    ),
    Layout(
        "from_value",
        "conversations array<struct<`from`:string,value:string>>",
        ("conversations[].from", "conversations[].value"),
        "transform(r.conversations, m -> "
        + _turn("CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END", "m.value")
        + ")",
    ),
    Layout(
        "instruction",
        "system string, instruction string, input string, output string",
        ("instruction", "output"),
        f"concat(CASE WHEN r.system <> '' THEN array({_turn("'system'", 'r.system')}) ELSE array() END, "
        f"array({_turn("'user'", "concat_ws('\n\n', r.instruction, nullif(r.input, ''))")}, "
        f"{_turn("'assistant'", 'r.output')}))",
        ("input", "system"),
    ),
    Layout(
        "prompt_response",
        "prompt string, response string",
        ("prompt", "response"),
        f"array({_turn("'user'", 'r.prompt')}, {_turn("'assistant'", 'r.response')})",
    ),
    Layout(
        "prompt_completion",
        "prompt string, completion string",
        ("prompt", "completion"),
        f"array({_turn("'user'", 'r.prompt')}, {_turn("'assistant'", 'r.completion')})",
    ),
)


def field_paths(record: Column) -> Column:
    """The sorted distinct field paths of a JSON record, two levels deep, joined by commas."""

    def keys(value: Column) -> Column:
        # the first is fast, but gives null for an object with a very long string
        return F.coalesce(F.json_object_keys(value), F.map_keys(F.from_json(value, "map<string,string>", JSON_OPTIONS)))

    def below(entry: Column) -> Column:
        objects = F.from_json(entry["value"], "array<string>", JSON_OPTIONS)
        inner = F.flatten(F.transform(objects, lambda o: F.coalesce(keys(o), F.array().cast("array<string>"))))
        listed = F.transform(F.array_distinct(inner), lambda k: F.concat(entry["key"], F.lit("[]."), k))
        nested = F.transform(keys(entry["value"]), lambda k: F.concat(entry["key"], F.lit("."), k))
        return (
            F.when(F.startswith(entry["value"], F.lit("[")) & (F.size(listed) > 0), listed)
            .when(F.startswith(entry["value"], F.lit("{")) & (F.size(nested) > 0), nested)
            .otherwise(F.array(entry["key"]))
        )

    entries = F.map_entries(F.from_json(record, "map<string,string>", JSON_OPTIONS))
    return F.array_join(F.sort_array(F.array_distinct(F.flatten(F.transform(entries, below)))), ",")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Per record: ``conv_id``, ``fingerprint``, ``layout`` and ``turns``; reads ``conv_id`` and ``record``."""
    rows = records.select("conv_id", "record", F.xxhash64(field_paths(F.col("record"))).alias("fingerprint"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS_TYPE)
    options = ", ".join(f"'{k}', '{v}'" for k, v in JSON_OPTIONS.items())
    for layout in layouts:
        hit = F.lit(False)
        for paths in layout.path_lists():
            hit = hit | (F.col("fingerprint") == F.xxhash64(F.lit(paths)))
        parsed = F.from_json("record", layout.schema, JSON_OPTIONS)
        # transform over a one-element array binds the parsed record to the name r
        own = F.expr(
            f"transform(array(from_json(record, '{layout.schema}', map({options}))), "
            f"r -> cast({layout.turns} AS {TURNS_TYPE}))[0]"
        )
        name = F.when(hit & parsed.isNotNull(), F.lit(layout.name)).otherwise(name)
        turns = F.when(hit, own).otherwise(turns)
    return rows.select("conv_id", "fingerprint", name.alias("layout"), turns.alias("turns"))




def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _PLAIN, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Per conversation: ``conv_id``, the ``formatted`` text and ``loss_spans`` (start, end) in it."""
    head = len(TURN), len(TEXT), len(END)
    parts = conversations.select(
        "conv_id",
        F.transform(
            F.coalesce("turns", F.array().cast(TURNS_TYPE)),
            lambda t: F.struct(
                escape(t["role"]).alias("role"),
                escape(t["text"]).alias("text"),
                F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained"),
            ),
        ).alias("parts"),
    )
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + head[0] + F.length(p["role"]) + head[1]
        end = start + F.length(p["text"])
        spans = F.when(
            p["trained"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        ).otherwise(state["spans"])
        return F.struct((end + head[2]).alias("at"), spans.alias("spans"))

    pieces = F.transform(
        "parts", lambda p: F.concat(F.lit(TURN), p["role"], F.lit(TEXT), p["text"], F.lit(END))
    )
    return parts.select(
        "conv_id",
        F.array_join(pieces, "").alias("formatted"),
        F.aggregate(
            "parts",
            F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")),
            step,
            lambda state: state["spans"],
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, with their original roles and texts."""
    pieces = F.split(formatted, r"\Q" + TURN + r"\E")
    return F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: unescape(
                F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
            ),
        ),
        "",
    )


def message_records(rows: DataFrame) -> DataFrame:
    """Conversation rows (``conv_id``, ``turn``, ``role``, ``text``) as one JSON record per conversation."""
    message = F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content")
    )
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn"), message.alias("message"))))
    return rows.groupBy("conv_id").agg(
        F.to_json(F.struct(F.transform(turns, lambda t: t["message"]).alias("messages"))).alias("record")
    )


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations: turn count, digests and loss text."""
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversation rows and read them back."""
    return formatted_digest(format_turns(canonical_turns(message_records(rows))))
