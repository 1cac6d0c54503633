"""Fingerprints of formatted conversations, read back from the formatted text."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from placepulse.llm.batches import map_rows
from placepulse.llm.chat import format_conversations, read_turn, unescape

SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation, to check a formatted corpus against its source.

    Holds the number of turns, a digest of all roles and texts, length and
    digest of the text that a model trains on, and the length of the output.
    Everything is parsed from the formatted pieces, in one pass that keeps
    only running digests.
    """
    formatted = format_conversations(conversations)

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, _, _, _, piece, start, end, _ in own:
                role, text = read_turn(piece)
                turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                if start is not None:
                    trained = unescape(piece[start:end])
                    loss.update(trained.encode("utf-8", "replace"))
                    loss_chars += len(trained)
                n_turns += 1
                formatted_chars += len(piece)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return map_rows(formatted, f"conv_id {kind}, {SCHEMA}", run)
