"""Chat transcripts from event logs.

A chat application logs what happens to a conversation: a message starts,
text streams in piece by piece, a user edits a message, an answer is
generated again.  Folding the events of each conversation in order gives its
final messages, which are then written in a template for training together
with the spans on which a model is trained.

The template marks turns by control strings that start with ``<|``.  Inside
roles and texts a backslash is doubled and one is put between ``<`` and
``|``, so no text can imitate a control string, and the original comes back
when the transcript is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, STOP = "<|turn|>", "<|text|>", "<|end|>\n"
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
#: Event kinds: a message with its role begins; text is appended; the text is
#: replaced; the text is discarded because it is generated anew.
KINDS = ("start", "delta", "edit", "regenerate")


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold(events: Iterator[tuple]) -> list[tuple[str, str]]:
    """``(role, text)`` of the final messages, in order of their numbers, from
    ``(message, kind, role, text)`` events in order."""
    messages: dict[int, list] = {}
    for message, kind, role, text in events:
        held = messages.setdefault(message, ["", []])
        if kind == "start":
            held[0] = role or ""
        elif kind == "delta":
            held[1].append(text or "")
        elif kind == "edit":
            held[1] = [text or ""]
        elif kind == "regenerate":
            held[1] = []
    return [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items())]


def render(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[int]]:
    """The transcript, and where the texts of the trained role start and end
    in it, one after the other."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = START + escaped(role) + TEXT, escaped(text)
        if role == trained:
            spans += [at + len(head), at + len(head) + len(body)]
        out += [head, body, STOP]
        at += len(head) + len(body) + len(STOP)
    return "".join(out), spans


def read_back(transcript: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a transcript."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(transcript)]


def _transcripts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, events in zip(batch.conv_id, batch.events):
            turns = fold((e["message"], e["kind"], e["role"], e["text"]) for e in events)
            rows.append((conv_id, *render(turns)))
        yield pd.DataFrame(rows, columns=["conv_id", "transcript", "trained_spans"])


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, transcript, trained_spans`` from ``conv_id, seq, message,
    kind, role, text`` events.

    Events are applied in order of ``seq``, ties in order of the other
    columns, so repeated events count each time.  Null roles and texts are
    empty; unknown kinds change nothing; events without a conversation form
    one of their own.  The spans are code points, start and end (exclusive)
    of every assistant text.  An empty log gives no transcripts."""
    order = F.struct("seq", "message", "kind", "role", "text")
    logs = events.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("events"))
    id_type = events.schema["conv_id"].dataType.simpleString()
    return logs.mapInPandas(_transcripts, f"conv_id {id_type}, transcript string, trained_spans array<long>")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        for conv_id, transcript, spans in zip(batch.conv_id, batch.transcript, batch.trained_spans):
            turns = read_back(transcript)
            trained = "".join(unescaped(transcript[a:b]) for a, b in zip(spans[::2], spans[1::2]))
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((
                conv_id, len(turns), sha256(whole.encode()).hexdigest(),
                len(trained), sha256(trained.encode()).hexdigest(), len(transcript),
            ))
        yield pd.DataFrame(
            rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the trained text, read
    back from finished transcripts."""
    id_type = transcripts.schema["conv_id"].dataType.simpleString()
    return transcripts.mapInPandas(
        _digests,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
