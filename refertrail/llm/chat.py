"""Chat transcripts from event logs, formatted for training.

A log holds what happened in a conversation, in order: text that was streamed to
a message, edits of a message, and regenerations. Both of the latter start a message
anew and take back all that came after it in the conversation. Folding the events
leaves the final messages, and these are rendered with markers between them.

Events are folded message by message, so a long log spreads over tasks. A formatted
conversation is one row, as a training example is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of events. Text of an edit replaces that of the message; a regenerated message is empty until more text is streamed.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


@dataclass(frozen=True)
class Template:
    """Markers of a turn: ``start`` role ``middle`` text ``end``.

    Inside roles and texts, markers and ``others``, which tokenizers may take for control tokens, get a
    backslash after their first character. One that already has some there gets one more, so nothing is lost.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        controls = (self.start, self.middle, self.end, *self.others)
        if any(len(c) < 2 or "\\" in c or c[0] in "".join(other[1:] for other in controls) for c in controls):
            raise ValueError("a control string needs two characters, no backslash, and a first character that stands inside none")

    def _places(self, between: str) -> str:
        """Where ``between`` follows the first character of a control string and backslashes and its rest come next."""
        controls = (self.start, self.middle, self.end, *self.others)
        return "|".join(rf"(?<={re.escape(c[0])}){between}(?=\\*{re.escape(c[1:])})" for c in controls)

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._places(r"\\"), "")


def messages(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the final messages of every conversation.

    ``events`` has conv_id, seq (the order of events in a conversation), position (of the message), role, kind
    and text. A message has the role that was last named for it. Null text and a missing role count as empty, other kinds of
    events as streamed text. An event that arrives more than once counts once. Events without conv_id, seq or position have no place and are left out.
    """
    placed = events.select("conv_id", "seq", "position", "role", "kind", "text").dropna(subset=["conv_id", "seq", "position"])
    anew = F.col("kind").isin(EDIT, REGENERATE)
    restarts = placed.groupBy("conv_id", "position").agg(F.max(F.when(anew, F.col("seq"))).alias("own"))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    restarts = restarts.withColumn("taken_back", F.max("own").over(before))
    valid = placed.join(restarts, ["conv_id", "position"]).filter("taken_back is null or seq > taken_back")
    text = F.when(F.col("kind") == REGENERATE, "").otherwise(F.coalesce("text", F.lit("")))
    current = F.when(F.col("own").isNull() | (F.col("seq") >= F.col("own")), F.struct("seq", text.alias("text")))
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role")))
    return valid.groupBy("conv_id", "position").agg(
        F.coalesce(role, F.lit("")).alias("role"), F.array_join(F.sort_array(F.collect_set(current))["text"], "").alias("text"))


def render(final: DataFrame, template: Template = Template(), learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, segments): each conversation of ``final`` (conv_id, position, role, text) in the order of positions.

    The formatted text is that of all segments (text, loss) in a row; loss marks what a model learns to say, the
    texts of ``learned`` roles without their markers. Null roles and texts are empty. Positions are distinct in a conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(template.start), template.escaped(role), F.lit(template.middle))
    segment = lambda c, loss: F.struct(c.alias("text"), loss.alias("loss"))
    turn = F.array(segment(head, F.lit(False)), segment(template.escaped(text), role.isin(*learned)),
                   segment(F.lit(template.end), F.lit(False)))
    in_order = F.sort_array(F.collect_list(F.struct("position", turn.alias("turn"))))
    return final.groupBy("conv_id").agg(F.flatten(in_order["turn"]).alias("segments"))


def formatted(segments: Column | str) -> Column:
    """The text of all segments."""
    return F.array_join(F.col(segments)["text"] if isinstance(segments, str) else segments["text"], "")


def turns(text: Column, template: Template = Template()) -> Column:
    """Array of (role, text), read back from a formatted conversation."""
    quoted = lambda s: rf"\Q{s}\E"
    parts = F.transform(F.split(text, quoted(template.start)), lambda t: F.split(t, f"{quoted(template.middle)}|{quoted(template.end)}"))
    # Nothing stands before the first start.
    return F.transform(F.filter(parts, lambda p: F.size(p) == 3), lambda p: F.struct(
        template.unescaped(p[0]).alias("role"), template.unescaped(p[1]).alias("text")))


def learned_texts(segments: Column, template: Template = Template()) -> Column:
    """Array of the original texts under the loss mask."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescaped(s["text"]))
