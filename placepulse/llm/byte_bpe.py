"""Byte-level BPE: texts to token ids and back, for vocabularies stored as merge ranks.

A piece of text is encoded by backtracking over longest matches. An
Aho-Corasick automaton over the vocabulary, with every byte mapped to the
Latin-1 character of the same value, gives the longest token starting at each
byte. A sequence of tokens is what merging by rank yields exactly when every
two neighbours are what merging yields for the two alone, so tokens are taken
greedily and shortened or taken back when a pair does not fit. Pair checks
are remembered; each byte position is given up at most once, which keeps the
work linear in the text.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterable, Iterator

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from placepulse.llm.batches import map_rows

# Splits a text into the pieces that are encoded separately: contractions,
# words, numbers and other signs with one leading space each, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Remembered pieces and pair checks per task; a full memory starts anew.
REMEMBERED = 600_000


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to bytes, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        # Of each token: its bytes, and the longest other token it begins with.
        self._length = [len(self._bytes.get(r, b"")) for r in range(max(self._bytes) + 1)]
        self._shorter = [-1] * len(self._length)
        for token, rank in ranks.items():
            starts = (ranks.get(token[:n], -1) for n in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next((r for r in starts if r >= 0), -1)
        self._fits: dict[int, bool] = {}
        self._packed: dict[str, bytes] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        known = self._packed
        pieces = self._split(text)
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
        parts = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = _pack(self.encode_piece(piece.encode("utf-8", "replace")))
                if len(piece) <= 64:
                    known[piece] = ids
            parts.append(ids)
        return b"".join(parts)

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Key, number of tokens and packed ids of every (key, text).

        Remembered pieces and pair checks, most of a codec's memory, are freed
        at the end: a Python worker outlives its tasks and takes on others.
        """
        try:
            for key, text in rows:
                ids = self.encode(text or "")
                yield key, len(ids) // 4, ids
        finally:
            self._packed, self._fits = {}, {}

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ``ids`` stand for; an unknown id is an error."""
        return b"".join(map(self._bytes.__getitem__, _unpack(ids)))

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece, exactly as merging by rank gives them."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        length, shorter, fits, size = self._length, self._shorter, self._fits, len(piece)
        longest = [-1] * (size + 1)
        for last, token in self._automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - length[token]] = token
        tokens: list[int] = []
        dead = bytearray(size + 1)
        start, before, token = 0, -1, longest[0]
        while start < size:
            while token >= 0:
                if not dead[start + length[token]]:
                    fit = fits.get((before << 32) + token)
                    if fit or fit is None and self._fit(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                start += length[token]
                before, token = token, longest[start]
            else:
                if not tokens:
                    raise ValueError("the vocabulary cannot spell this text")
                dead[start] = 1
                start -= length[before]
                tokens.pop()
                token = shorter[before]
                before = tokens[-1] if tokens else -1
        return tokens

    def _fit(self, before: int, token: int) -> bool:
        """Whether merging leaves two neighbours (or, after -1, a first token) as they are."""
        if len(self._fits) > REMEMBERED:
            self._fits.clear()
        own = [token] if before < 0 else [before, token]
        fit = self._merge(b"".join(self._bytes[t] for t in own)) == own
        self._fits[(before << 32) + token] = fit
        return fit

    def _merge(self, spelt: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours again and again; for the bytes of one or two tokens."""
        none = len(self._length)
        parts = [spelt[i : i + 1] for i in range(len(spelt))]
        ranks = [self._ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = self._ranks.get(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = self._ranks.get(parts[i - 1] + parts[i], none)
        return [self._ranks.get(p, -1) for p in parts]


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack(ids: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(ids) // 4}I", ids)


def ranks_from(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file's content."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines()) if t}


@functools.lru_cache(maxsize=2)
def codec_from(vocabulary: bytes, pattern: str) -> BytePairCodec:
    """The codec of a rank file's content, built once per Python worker."""
    return BytePairCodec(ranks_from(vocabulary), pattern)


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode_texts(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode every whole text; returns the id column, ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as packed little-endian 32-bit integers, the
    form in which training shards store them. A null text counts as empty and
    has no tokens; repeated rows are encoded each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(rows: Iterator[tuple]) -> Iterable[tuple]:
        return codec_from(shared.value, pattern).encode_rows(rows)

    kind = docs.schema[id_column].dataType.simpleString()
    return map_rows(
        docs.select(id_column, text_column), f"`{id_column}` {kind}, n_tokens long, ids binary", encode
    )


def decode_ids(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to a table of encoded texts.

    Null ids decode to no bytes. The other columns are kept; an earlier
    ``decoded`` column is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = encoded.select(*[c for c in encoded.columns if c != "decoded"])
    place = kept.columns.index("ids")

    def decode(rows: Iterator[tuple]) -> Iterable[tuple]:
        spelt = {rank: token for token, rank in ranks_from(shared.value).items()}
        for row in rows:
            yield *row, b"".join(map(spelt.__getitem__, _unpack(row[place] or b"")))

    schema = StructType([*kept.schema.fields, StructField("decoded", BinaryType())])
    return map_rows(kept, schema, decode)
