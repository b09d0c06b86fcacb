"""Chat conversations as training text, with the part of each text that the loss covers.

A template declares the markers, the roles that are learned and the order of turns as a finite-state
machine. Texts are escaped, so no text can end its turn or open another, and can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written. Markers start with `<`, which escaped texts never contain."""

    opening: str = "<turn "
    opened: str = ">"
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    #: (state, role) -> state
    steps: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed", ("start", "user"): "asked", ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    final: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    """Without `<` and `>`, and with every backslash starting a code of two characters."""
    for sign, code in (("\\", "\\s"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(sign), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for sign, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\s")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: id, `segments` (text, loss), `formatted` (the segments joined), `state` and `valid`.

    `turns` has the columns id, turn, role and text. Turns are ordered by number, and equal numbers by role
    and text; null texts and roles count as empty. `valid` says whether the turns follow the template's
    order and end in a final state; where they don't, `state` is `invalid` from the first wrong turn on, or
    the state reached. Invalid conversations are formatted all the same. Rows without an id form one
    conversation. A conversation is one row of the result, and so has to fit in memory.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    chats = turns.select(F.col(id_column).alias("id"), F.struct("turn", text("role").alias("role"), text("text").alias("text")).alias("own")).groupBy("id").agg(
        F.array_sort(F.collect_list("own")).alias("turns"))
    steps = F.create_map(*[F.lit(x) for (state, role), to in template.steps.items() for x in (f"{state} {role}", to)])
    state = F.aggregate("turns", F.lit(template.start), lambda at, t: F.coalesce(steps[F.concat_ws(" ", at, t["role"])], F.lit("invalid")))
    segment = lambda x, loss: F.struct(x.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), escape(t["role"]), F.lit(template.opened)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False)))))
    return chats.select("id", segments.alias("segments"), state.alias("state")).select(
        F.col("id").alias(id_column), "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "state",
        F.col("state").isin(*template.final).alias("valid"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation."""
    body = lambda x: F.split_part(x, F.lit(template.closing), F.lit(1))
    parts = F.filter(F.transform(F.split(formatted, template.opening), body), lambda x: x != "")
    role = lambda x: F.substring_index(x, template.opened, 1)
    return F.transform(parts, lambda x: F.struct(
        unescape(role(x)).alias("role"), unescape(F.substr(x, F.length(role(x)) + len(template.opened) + 1)).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of what is learned, read back from the formatted text."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    rows = format_chats(turns).select("conv_id", "formatted", "valid", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")
