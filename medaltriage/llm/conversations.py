"""Chat training texts rebuilt from event logs.

A log holds what happened to each message: its start, streamed pieces, edits and fresh
starts.  Messages are folded first, so that a long conversation is put together from finished
messages only; then each conversation is rendered as one text with a mask for the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Events that replace whatever a message said before them.
FRESH = ["start", "edit", "regenerate"]


def escape(text: str) -> str:
    """Adds one backslash inside ``<|`` (and inside earlier escapes), so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text for (role, text) messages, and the (start, end) places of assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that :func:`render` was given."""
    messages = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END + "\n").partition("\n")
        role = re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))
        messages.append((role, unescape(text)))
    return messages


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, seq, role, text) of each final message.

    Reads conv_id, message (its number within the conversation), seq, kind (start, delta, edit
    or regenerate), role and text.  A text is what its latest start, edit or regeneration said
    and all deltas since, in order of ``seq``; null texts count as empty.  The role is the
    latest given.  Events delivered twice with one seq count once.
    """
    listed = F.array_sort(F.collect_set(F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(listed.alias("log"))
    fresh = F.array_max(F.transform(F.filter("log", lambda e: e.kind.isin(FRESH)), lambda e: e.seq))
    roles = F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull())
    return folded.withColumn("fresh", fresh).select(
        "conv_id", F.col("log")[0].seq.alias("seq"), F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(F.filter("log", lambda e: F.col("fresh").isNull() | (e.seq >= F.col("fresh"))), lambda e: e.text), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Per conversation: conv_id, ``formatted`` and ``loss`` (places of assistant texts in it,
    in code points).  See :func:`fold_messages` for the events."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            drawn = [render([(m["role"], m["text"]) for m in row.as_py()]) for row in batch.column("messages")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([d[0] for d in drawn], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in d[1]] for d in drawn], kind)], ["conv_id", "formatted", "loss"])

    conversations = fold_messages(events).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "role", "text"))).alias("messages"))
    return conversations.select(F.col("conv_id").cast("long"), "messages").mapInArrow(
        draw, "conv_id long, formatted string, loss array<struct<start:int,end:int>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted_chars): the messages found in formatted texts, and
    the unescaped text under the loss mask."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
            learned = ["".join(unescape(text[s["start"]: s["end"]]) for s in loss.as_py()) for text, loss in zip(texts, batch.column("loss"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, turn), pa.array(learned, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.mapInArrow(read, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: number and digest of its turns,
    length and digest of the text that counts for the loss, and the formatted length."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_back(format_conversations(events)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
