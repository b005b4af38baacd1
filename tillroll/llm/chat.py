"""Formatting of chats into training text with a loss mask.

A template says declaratively how a turn is marked and which roles may follow each
other. A finite-state machine over the roles checks a conversation's turn order,
and the template turns the conversation into segments of text, each flagged for
whether the model is trained on it. Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markup of a turn, the roles that are trained on, and the machine's moves.

    A turn is `open`, its role, `middle`, its text, `close`. In roles and texts, each
    key of `escapes` is replaced, in order, and put back in reverse order; so neither
    can contain a mark, as all marks hold a character that is escaped.
    """

    open: str = "<turn "
    middle: str = ">"
    close: str = "</turn>\n"
    escapes: tuple[tuple[str, str], ...] = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
    trained: tuple[str, ...] = ("assistant",)
    #: state -> role -> next state; a role without a move is out of turn.
    moves: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    for plain, safe in template.escapes:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    for plain, safe in reversed(template.escapes):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def turn_order_error(turns: Column, template: ChatTemplate) -> Column:
    """1-based place of the first turn that is out of order; null if there is none."""
    moves = F.create_map(
        *[F.lit(x) for state, roles in template.moves.items() for role, target in roles.items() for x in (f"{state} {role}", target)]
    )

    def step(at: Column, turn: Column) -> Column:
        target = F.element_at(moves, F.concat_ws(" ", at["state"], turn["role"]))
        wrong = F.coalesce(at["wrong"], F.when(target.isNull(), at["place"]))
        return F.struct(F.coalesce(target, at["state"]).alias("state"), (at["place"] + 1).alias("place"), wrong.alias("wrong"))

    start = F.struct(F.lit("start").alias("state"), F.lit(1).alias("place"), F.lit(None).cast("int").alias("wrong"))
    return F.aggregate(turns, start, step)["wrong"]


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), formatted, wrong_turn.

    Rows (conv_id, turn, role, text) are taken in the order of turn, then role and text,
    nulls first; repeated rows are turns of their own. A null role or text is empty. All
    rows without a conv_id are one conversation. `formatted` is the segments end to end;
    `wrong_turn` is the place of the first turn out of order, or null. Such conversations
    are formatted too, for the caller to keep or not. A conversation is one row of output,
    so its turns meet in one task; rows are combined before they are shuffled.
    """
    row = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), escape(turn["role"], template), F.lit(template.middle))
        return F.array(
            piece(head, F.lit(False)), piece(escape(turn["text"], template), turn["role"].isin(*template.trained)), piece(F.lit(template.close), F.lit(False))
        )

    parts = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), turn_order_error(F.col("turns"), template).alias("wrong_turn"))
    return parts.select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "wrong_turn")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    marked = F.filter(F.split(formatted, r"\Q" + template.close + r"\E", -1), lambda x: x != "")

    def turn(x: Column) -> Column:
        body = F.substring(x, F.lit(len(template.open) + 1), F.length(x))
        cut = F.instr(body, template.middle)
        role, text = F.substring(body, F.lit(1), cut - 1), F.substring(body, cut + len(template.middle), F.length(body))
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(marked, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and hashes.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn), loss_chars
    and loss_sha256 (of the text that is trained on), formatted_chars, wrong_turn.
    """
    chats = format_conversations(turns, template).withColumn("turns", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
    return chats.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "wrong_turn",
    )
