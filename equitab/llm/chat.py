"""Chat training examples: one for every assistant turn, with all earlier turns as context.

A turn is written ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. A control string inside a text gets a backslash after its ``<``,
as do strings that already look so, which makes the change reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


_ROLE = {"%": "%25", "\n": "%0A", "<": "%3C"}


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for a, b in pairs:
        text = F.replace(text, F.lit(a), F.lit(b))
    return text


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations`` (conv_id, turn, role, text): conv_id, example, last, text, loss_start, loss_end.

    Only the characters from loss_start to before loss_end, the reply, are to be
    trained on. ``example`` is the reply's place in the conversation. Turns that
    follow the last reply make an example without a loss, so that the one marked
    ``last`` always holds the whole conversation. A null role or text is empty; repeated
    rows stay as turns of their own, and ties of turn go by role and text. As a
    reply's context is one text, a conversation must fit in memory.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), _replaced(t.role, list(_ROLE.items())), F.lit("\n"))
    rows = grouped.select(
        "conv_id", F.size("turns").alias("n"), F.transform("turns", lambda t: t.role == "assistant").alias("reply"),
        F.transform("turns", head).alias("heads"), F.transform("turns", lambda t: escape(t.text)).alias("texts"))
    wanted = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("reply", i - 1) | (i == F.col("n")))
    rows = rows.select("*", F.explode(wanted).alias("example"))
    upto = lambda k: F.array_join(F.zip_with(F.slice("heads", 1, k), F.slice("texts", 1, k), lambda h, t: F.concat(h, t, F.lit(END))), "")
    i = F.col("example")
    start = F.length(upto(i - 1)) + F.length(F.get("heads", i - 1))
    size = F.when(F.get("reply", i - 1), F.length(F.get("texts", i - 1))).otherwise(0)
    return rows.select("conv_id", "example", (i == F.col("n")).alias("last"), upto(i).alias("text"), start.cast("int").alias("loss_start"),
                       (start + size).cast("int").alias("loss_end"))


def parse_turns(text: Column) -> Column:
    """The turns (role, text) of an example's text."""
    def one(part: Column) -> Column:
        at = F.instr(part, "\n")
        return F.struct(_replaced(F.substr(part, F.lit(1), at - 1), [(b, a) for a, b in reversed(_ROLE.items())]).alias("role"),
                        unescape(F.substr(part, at + 1, F.length(part) - at - len(END))).alias("text"))
    return F.transform(F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30), one)


def trained_text(example_text: Column, start: Column, end: Column) -> Column:
    """The reply under an example's loss mask, as it was before escaping."""
    return unescape(F.substr(example_text, start + 1, end - start))
