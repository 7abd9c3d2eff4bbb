"""Chat formatting: conversations with typed content parts become one text each, with a loss mask.

A turn's parts are texts, images, audio clips or documents. A visitor per type
turns each part into text in its place: texts as they are, attachments as a
placeholder, with a record of what the placeholder refers to and how many tokens
it will take once expanded. Control strings inside texts are escaped in a way that
reading back undoes.

All work is in DataFrame functions. A conversation is one row of the result, so
it has to fit one task; conversations are spread by their id.

Defined results: null texts, roles and types are empty; parts of an unknown type
count as text. Turns go by number, then role and text, null numbers first; repeated
turns stay. Rows without a conversation id form one conversation. An empty table
gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PART_TYPE = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
)
#: Pixels on a side of an image patch, tokens a second of sound, tokens a page: what a placeholder expands to.
PATCH_PIXELS, SOUND_TOKENS, PAGE_TOKENS = 28, 25, 512

#: Tokens that each type of attachment expands to.
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: F.ceil(p["width"] / PATCH_PIXELS) * F.ceil(p["height"] / PATCH_PIXELS),
    "audio": lambda p: F.ceil(p["seconds"] * SOUND_TOKENS),
    "document": lambda p: p["pages"] * PAGE_TOKENS,
}


def escaped(text: Column) -> Column:
    """Text in which no control string begins: each of their openings gets a second bar."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def visit(part: Column, before: Column) -> Column:
    """A part's text in the formatted turn, after the part ``before``."""
    # A control string may also begin in one text and go on in the next.
    split = ~F.coalesce(before["type"].isin(*ATTACHMENTS), F.lit(False)) & before["text"].endswith("<") & part["text"].startswith("|")
    shown = F.concat(F.when(split, "|").otherwise(""), escaped(part["text"]))
    for kind in ATTACHMENTS:
        shown = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def attachment(part: Column) -> Column:
    tokens = F.lit(None).cast("long")
    for kind, expanded in ATTACHMENTS.items():
        tokens = F.when(part["type"] == kind, expanded(part).cast("long")).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), F.coalesce(tokens, F.lit(0).cast("long")).alias("tokens"))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is only a text."""
    none = [F.lit(None).alias(c) for c in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *none)).cast(f"array<{PART_TYPE}>")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``parts`` (or ``text``) rows as one row per conversation.

    ``formatted`` is the whole text and ``loss_spans`` marks, in characters, the
    bodies of the turns to learn from. ``attachments`` lists what the placeholders
    stand for, in their order, and ``attachment_tokens`` what they expand to.
    """
    parts = F.col("parts") if "parts" in turns.columns else text_parts(F.col("text"))
    parts = F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        F.filter(parts, lambda p: F.coalesce(p["type"].isin(*ATTACHMENTS), F.lit(False)) | (F.length(p["text"]) > 0)).alias("parts"),
    )
    rows = rows.select(
        "conv_id", "turn", "role", "head",
        F.array_join(F.transform("parts", lambda p, i: visit(p, F.get("parts", i - 1))), "").alias("body"),
        F.transform(F.filter("parts", lambda p: p["type"].isin(*ATTACHMENTS)), attachment).alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    written = F.length("head") + F.length("body") + len(END)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.sum(written).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - F.length("body")
    )
    turn = F.struct("place", "role", "start", "head", "body", "attachments")
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    to_learn = F.filter("turns", lambda t: t["role"] == loss_role)
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(to_learn, lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).alias("length"))).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, unescaped."""
    pieces = F.split(formatted, END.replace("|", r"\|"))
    role = lambda p: F.substring_index(F.substring_index(p, BODY, 1), TURN, -1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(F.substring_index(p, BODY, -1)).alias("text")),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and hashes of each conversation's turns and loss text, read back from its formatted text."""
    out = format_conversations(turns).withColumns(
        {"turns": read_turns(F.col("formatted")), "loss": read_loss_text(F.col("formatted"), F.col("loss_spans"))}
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
