"""Formatting conversations as training text with a loss flag for each segment.

A template states how turns are marked, which roles are learned from and which role may follow
which. The roles of a conversation run through that state machine; every turn then gives three
segments: its opening mark, its text and its closing mark. Control strings inside roles and texts
are escaped, so that a text can neither end its turn nor open another, and can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the learned roles, and the roles that may follow each state."""

    open_turn: str = "<|im_start|>"
    after_role: str = "\n"
    close_turn: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escape(text: Column) -> Column:
    r"""Put a backslash into each ``<|``, and one more into each ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """As :func:`escape`, and without line ends, which close a role."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    """The role that :func:`escape_role` was given."""
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the training text; ``segments`` are its parts in order, each with ``text`` and
    ``loss``. ``valid`` tells whether the roles follow the template's order; conversations that
    don't are formatted too, so that the caller decides. Rows go by turn, then role, then text;
    repeated rows stay, null roles and texts count as empty, and rows with a null ``conv_id`` form
    one conversation. A conversation is one training row, so it has to fit into a row. Further
    columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    steps = F.lit([f"{state}\n{role}" for state, roles in template.follows.items() for role in roles])
    end_state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda state, t: F.when(
            F.array_contains(steps, F.concat(state, F.lit("\n"), t["role"])), t["role"]
        ).otherwise(F.lit("invalid")),
    )
    learned = F.lit(list(template.learned))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(
                    F.concat(F.lit(template.open_turn), escape_role(t["role"]), F.lit(template.after_role)),
                    F.lit(False),
                ),
                segment(escape(t["text"]), F.array_contains(learned, t["role"])),
                segment(F.lit(template.close_turn), F.lit(False)),
            ),
        )
    )
    return (
        chats.select("conv_id", (end_state != "invalid").alias("valid"), segments.alias("segments"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    parts = F.split(formatted, rf"\Q{template.close_turn}\E")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescape_role(
                F.substring_index(F.substring(part, len(template.open_turn) + 1, 1 << 30), template.after_role, 1)
            ).alias("role"),
            unescape(F.regexp_replace(part, rf"(?s)^.*?\Q{template.after_role}\E", "")).alias("text"),
        ),
    )


def digests(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and digests of formatted conversations, read back from ``formatted`` and ``segments``."""
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
    )
    turns = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return chats.withColumns({"turns": read_turns(F.col("formatted"), template), "learned": learned}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
