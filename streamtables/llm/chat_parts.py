"""Chat formatting: turns of typed content parts flattened into marked, reversible text.

A turn's content is a list of parts: text, image, audio or document. A visitor turns each part
into text, in order. Attachments become numbered placeholders, and their references and the
tokens they expand to are recorded beside the text. Turns are marked as

    ### role: content </turn>

and every character in a text that could begin a control string is escaped with a backslash,
so no text can open, close or imitate a turn or placeholder, and reading restores it exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = (
    "conv_id bigint, turn bigint, role string, formatted string, trained boolean, tokens bigint, "
    "attachments array<struct<number:int,type:string,uri:string,tokens:bigint>>"
)
#: Patch edge in pixels, tokens a second of audio, tokens a document page.
IMAGE_PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 512

ESCAPED = re.compile(r"([\\#<:])")
ESCAPE = re.compile(r"\\(.)", re.S)
TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)
PLACEHOLDER = re.compile(r"(\\.)|<(?:image|audio|document) \d+>", re.S)


def escape(text: str) -> str:
    return ESCAPED.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPE.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn; ``attachments`` holds what the placeholders stand for."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []
        self.visits: Mapping[str, Callable[[Mapping], str]] = {
            "text": lambda p: escape(p["text"] or ""),
            "image": lambda p: self.attach(p, math.ceil((p["width"] or 1) / IMAGE_PATCH) * math.ceil((p["height"] or 1) / IMAGE_PATCH)),
            "audio": lambda p: self.attach(p, math.ceil((p["seconds"] or 0) * AUDIO_RATE)),
            "document": lambda p: self.attach(p, (p["pages"] or 1) * PAGE_TOKENS),
        }

    def attach(self, part: Mapping, tokens: int) -> str:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "type": part["type"], "uri": part["uri"], "tokens": tokens})
        return f"<{part['type']} {number}>"

    def flatten(self, parts: list[Mapping] | None) -> str:
        return "".join(self.visits[p["type"]](p) for p in (parts if parts is not None else []) if p is not None)


def text_part(text: Column) -> Column:
    """A plain text as the content of a turn."""
    kinds = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), *(F.lit(None).cast(k).alias(n) for n, k in kinds.items()))
    return F.array(part)


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``) as marked text.

    Returns the marked text as ``formatted``, whether its content is ``trained`` on (under the
    loss mask), its ``attachments`` and the ``tokens`` they expand to. The turns of a
    conversation, put together in order, are its formatted text. Null parts and texts are
    empty, a null role is an empty one, and repeated rows are turns of their own. A part of
    an unknown type fails the job.
    """

    def flat(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, turn, role, parts in frame.itertuples(index=False):
                visitor = PartVisitor()
                role = role if isinstance(role, str) else ""
                text = f"### {escape(role)}: {visitor.flatten(parts)} </turn>\n"
                rows.append((conv, turn, role, text, role == trained_role, sum(a["tokens"] for a in visitor.attachments), visitor.attachments))
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "formatted", "trained", "tokens", "attachments"]).astype({"conv_id": "Int64", "turn": "Int64"})

    return turns.select("conv_id", "turn", "role", F.col("parts").cast(PARTS)).mapInPandas(flat, FORMATTED)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a formatted text; placeholders are left out."""
    at = 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"not a marked turn at character {at}: {formatted[at : at + 40]!r}")
        yield unescape(found[1]), unescape(PLACEHOLDER.sub(lambda m: m[1] or "", found[2][:-1]))
        at = found.end()


def conversation_digests(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What a reader gets back from formatted turns, as lengths and digests per conversation.

    Turns are read in order of ``turn``, then role and text, nulls first. Each task streams
    through its conversations and keeps only their running digests, however long they are.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None

        def closed() -> tuple:
            n, turns, chars, loss, length = state
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for frame in frames:
            done = []
            for new, text in frame.itertuples(index=False):
                new = None if pd.isna(new) else int(new)
                if state is None or new != conv:
                    if state is not None:
                        done.append(closed())
                    conv, state = new, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                    if role == trained_role:
                        state[2] += len(content)
                        state[3].update(content.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if state is not None:
            yield pd.DataFrame([closed()], columns=columns).astype({"conv_id": "Int64"})

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted").mapInPandas(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
