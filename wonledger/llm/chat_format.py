"""Chats as one training text, checked by reading them back.

Grammar of a formatted chat (no white space between the parts)::

    chat      = turn*
    turn      = assistant | other
    assistant = text "</s>"
    other     = "[INST]" role "</>" text "[/INST]"

A text that contains a control string, or something that looks like an escaped
one, would be read back wrongly. Every chat is therefore parsed again and
compared with its source, and turns that conflict are escaped until the result
is identical: each control string in them gets one more backslash after its
first character, which the parser takes off again.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs

OPEN, ROLE_END, CLOSE, END = "[INST]", "</>", "[/INST]", "</s>"
#: Control strings: first character, backslashes of earlier escapes, the rest.
_CONTROL = re.compile(r"(\[(?=\\*/?INST)|<(?=\\*/))(\\*)(/?INST\]|/s>|/>)")
_ESCAPED = re.compile(r"(\[(?=\\*/?INST)|<(?=\\*/))\\(\\*)(/?INST\]|/s>|/>)")


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _render(role: str, text: str) -> str:
    return text + END if role == "assistant" else OPEN + role + ROLE_END + text + CLOSE


def parse(chat: str) -> tuple[list[Turn], list[tuple[int, int]]]:
    """The turns of a formatted chat and the spans of its assistant texts.

    Raises ValueError if the text does not follow the grammar."""
    turns, spans, at = [], [], 0
    while at < len(chat):
        if chat.startswith(OPEN, at):
            role_end = chat.index(ROLE_END, at + len(OPEN))
            end = chat.index(CLOSE, role_end)
            turns.append(Turn(unescape(chat[at + len(OPEN):role_end]), unescape(chat[role_end + len(ROLE_END):end])))
            at = end + len(CLOSE)
        else:
            end = chat.index(END, at)
            turns.append(Turn("assistant", unescape(chat[at:end])))
            spans.append((at, end))
            at = end + len(END)
    return turns, spans


def _reads_back(chat: str, turns: list[Turn]) -> bool:
    try:
        return parse(chat)[0] == turns
    except ValueError:
        return False


def format_chat(turns: list[Turn]) -> str:
    """The formatted chat; parsing it gives exactly ``turns``."""
    parts = []
    for turn in turns:
        role, text = turn
        while not _reads_back(part := _render(role, text), [turn]):
            role, text = role if role == "assistant" else escape(role), escape(text)
        parts.append(part)
    chat = "".join(parts)
    if not _reads_back(chat, turns):
        chat = "".join(_render(t.role if t.role == "assistant" else escape(t.role), escape(t.text)) for t in turns)
    return chat


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from rows (conv_id, turn, role, text).

    Rows are put in order of turn (null first), then role and text; repeated
    rows are repeated turns. Null roles and texts count as empty. The spans
    [start, end) mark the assistant texts in ``formatted``, in code points.
    """
    ship_package_with_udfs()

    @F.pandas_udf("struct<formatted:string,loss_spans:array<struct<start:int,end:int>>>")
    def run(chats: pd.Series) -> pd.DataFrame:
        texts = [format_chat([Turn(t["role"], t["text"]) for t in chat]) for chat in chats]
        return pd.DataFrame({"formatted": texts, "loss_spans": [
            [{"start": a, "end": b} for a, b in parse(text)[1]] for text in texts]})

    turns = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turns)).alias("turns"))
    return chats.withColumn("out", run("turns")).select("conv_id", "out.*")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Digests of formatted chats, read back from text and loss spans alone:
    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 of the unescaped text under the loss mask, and
    formatted_chars."""
    ship_package_with_udfs()

    @F.pandas_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
    def run(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, spans):
            turns, _ = parse(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in marked)
            told = "".join(f"{t.role}\n{t.text}\n" for t in turns)
            rows.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.withColumn("out", run("formatted", "loss_spans")).select("conv_id", "out.*")
