"""Chat formatting: render conversations with any template and find each turn in the output.

The template is a black box, a function from a list of turns to text. Each
conversation is rendered turn by turn; what one more turn adds to the output
is that turn's span. A template that changes text it has already written
(one that drops earlier reasoning, say) is noticed, as its output no longer
begins with the previous one. Every turn is rendered with all turns before it,
unless the caller declares how far back the template looks; then only those are
rendered again, and a conversation of any length streams through a task.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.llm.batches import map_rows

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

# With a declared reach, so many turns more are kept before old ones are let go.
SPARE_TURNS = 8

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat models read as control signs; a text must not contain any.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPE = re.compile(r"\\|" + "|".join(map(re.escape, CONTROL)))
_UNESCAPE = re.compile(r"\\(.)", re.DOTALL)
_PIECE = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.DOTALL
)

SCHEMA = (
    "turn_index long, start long, end long, piece string, "
    "loss_start int, loss_end int, rewritten boolean"
)


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character."""
    return _ESCAPE.sub(lambda m: f"{m[0][0]}\\{m[0][1:] or chr(92)}" if m[0] != "\\" else "\\\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: each turn by itself between marks, texts escaped reversibly."""
    return "".join(f"{TURN}{escape(t['role'])}{TEXT}{escape(t['content'])}{END}\n" for t in turns)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of one turn written by ``marked_turns``."""
    found = _PIECE.fullmatch(piece)
    if not found:
        raise ValueError(f"not one formatted turn: {piece[:60]!r}")
    return unescape(found[1]), unescape(found[2])


def _content_span(render: Template, context: list[Turn], turn: Turn, shared: int, piece: str) -> tuple[int, int]:
    """Where a turn's text stands inside its piece: between what does not change with the text."""
    probes = [render([*context, turn | {"content": probe}])[shared:] for probe in ("a", "b")]
    before = len(os.path.commonprefix(probes))
    after = len(os.path.commonprefix([p[::-1] for p in probes]))
    return before, max(before, len(piece) - after)


def locate_turns(
    render: Template,
    turns: Iterable[Turn],
    trained_roles: tuple[str, ...] = ("assistant",),
    reach: int | None = None,
) -> Iterator[tuple[int, int, str, int | None, int | None, bool]]:
    """For each turn: start, end, the text it adds, its loss span and whether history changed.

    The loss span covers the texts of ``trained_roles`` inside the piece. From
    the turn on that makes a template rewrite what stood before, every turn is
    marked ``rewritten`` and has no loss span, as its final place is unknown.
    ``reach`` declares that what a turn adds depends on so many turns before it
    at most, and that older ones are never changed; without it, whole prefixes
    are rendered, which takes time in the square of the number of turns.
    """
    context: list[Turn] = []
    start, rewritten = 0, False
    previous = render(context)
    for turn in turns:
        if reach is not None and len(context) >= reach + SPARE_TURNS:
            context = context[len(context) - reach :]
            previous = render(context)
        output = render([*context, turn])
        shared = len(previous)
        if not output.startswith(previous):
            rewritten = True
            shared = len(os.path.commonprefix([previous, output]))
        piece = output[shared:]
        span: tuple[int | None, int | None] = (None, None)
        if turn["role"] in trained_roles and not rewritten:
            span = _content_span(render, context, turn, shared, piece)
        yield start, start + len(piece), piece, *span, rewritten
        start += len(piece)
        context.append(turn)
        previous = output


def format_conversations(
    conversations: DataFrame,
    render: Template = marked_turns,
    trained_roles: tuple[str, ...] = ("assistant",),
    reach: int | None = None,
) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one output row per turn, in order.

    Rows of a conversation are taken by turn, ties by role and text, nulls
    first; a null role or text is empty, and rows without a conv_id make one
    conversation. Returns conv_id, turn_index from 0, the turn's ``start`` and
    ``end`` in the whole output, the ``piece`` between them, the loss span
    inside the piece (null where nothing is trained on) and ``rewritten``.
    The pieces of a conversation, joined in order, are its output; they stay
    in order within a partition. ``reach`` is that of ``locate_turns``; the
    library's own template has none, so its conversations may be of any length.
    """
    if render is marked_turns:
        reach = 0
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (
        conversations.select("conv_id", "turn", *text)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            turns = ({"role": role, "content": content} for _, _, role, content in own)
            for i, located in enumerate(locate_turns(render, turns, trained_roles, reach)):
                yield conv_id, i, *located

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return map_rows(ordered, f"conv_id {kind}, {SCHEMA}", run)
