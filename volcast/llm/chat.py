"""Conversations rebuilt from an event log and rendered for training.

A log holds one row per event of a message: ``delta`` appends text, ``edit``
replaces the text so far, and ``regenerate`` starts the message anew.  Events
may arrive in any order; their sequence numbers decide.  Messages are folded
first and conversations joined from finished messages, so a long stream of
deltas never has to fit in one place with the rest of its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each control character and what stands for it inside texts and role names.
ESCAPES = (("~", "~0"), ("<", "~1"), ("[", "~2"), ("]", "~3"))
MARKS = {"user": "INST", "assistant": "ANSWER"}
END = "</s>"


def escape(text: Column) -> Column:
    """Text in which no control string of the template can occur."""
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) from events.

    ``events`` holds conv_id, turn, seq, kind, role and text.  Events sort by
    seq, equal ones by kind and text; exact repeats of an event count once.
    Null text is empty, and unknown kinds change nothing.  The role is that of
    the last event that names one.
    """
    text = F.coalesce("text", F.lit(""))
    one = F.struct("seq", "kind", text.alias("text"), "role")
    in_order = F.array_sort(F.array_distinct(F.collect_list(one)))
    parts = events.groupBy("conv_id", "turn").agg(in_order.alias("events"))
    starts = F.transform("events", lambda x, k: F.when(x["kind"].isin("edit", "regenerate"), k).otherwise(0))
    parts = parts.withColumn("first", F.array_max(starts))
    used = F.filter("events", lambda x, k: (k >= F.col("first")) & x["kind"].isin("edit", "delta"))
    named = F.filter(F.transform("events", lambda x: x["role"]), lambda role: role.isNotNull())
    return parts.select("conv_id", "turn", F.coalesce(F.try_element_at(named, F.lit(-1)), F.lit("")).alias("role"),
                        F.array_join(F.transform(used, lambda x: x["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation, with the spans that carry loss.

    Returns conv_id, ``formatted`` and ``loss_spans``: start (from 0) and
    length in code points of every assistant text, as escaped.  Turns sort by
    number, then role and text; repeated turns all stay.
    """
    mark = F.col("role")
    tag = F.coalesce(*[F.when(mark == role, name) for role, name in MARKS.items()],
                     F.concat(F.lit("ROLE "), escape(mark)))
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.select("conv_id", "turn", "role", escape(F.col("text")).alias("body"), tag.alias("tag"))
    head, tail = F.concat(F.lit("["), "tag", F.lit("] ")), F.concat(F.lit(" [/"), "tag", F.lit("]" + END))
    turns = turns.select("conv_id", F.struct(
        "turn", "role", "body", F.concat(head, "body", tail).alias("shown"), F.length(head).alias("skip")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + turn["skip"]).alias("start"), F.length(turn["body"]).alias("length"))
        more = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(turn["shown"])).alias("at"), more.alias("spans"))

    return whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
                        F.aggregate("turns", start, step, lambda state: state["spans"]).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the text under the loss mask, recovered from rendered conversations."""
    shown = F.filter(F.split("formatted", END), lambda x: x != "")

    def turn(x: Column) -> Column:
        close = F.instr(x, "]")
        tag = F.substring(x, F.lit(2), close - 2)
        role = F.coalesce(*[F.when(tag == name, role) for role, name in MARKS.items()],
                          unescape(F.substring(tag, F.lit(6), F.length(tag))))
        body = F.substring(x, close + 2, F.length(x) - 2 * close - 3)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    spans = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    return formatted.select("conv_id", F.transform(shown, turn).alias("turns"),
                            F.array_join(spans, "").alias("loss_text"), F.length("formatted").alias("formatted_chars"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 sums of what rendered conversations hold, for comparing runs."""
    back = read_back(formatted)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def format_log(events: DataFrame) -> DataFrame:
    """Fold a conversation event log and render every conversation."""
    return render(fold_events(events))
