"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A long text is cut in half until the parts are short. The halves are encoded on
their own, and neighbours are joined by encoding a window around the cut anew.
The window grows on both sides until its edges can't move any more:

- between a visible character and white space after it, no match of the split
  pattern ever spans, whatever surrounds it, so tokens outside a window with
  such edges are those of the whole text;
- inside one long unbroken match, a token sequence is the encoding of its bytes
  exactly if each two neighbours encode to themselves, so the window grows until
  the pairs at its edges do.

Decoding concatenates the bytes of the parts up the same tree.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
LEAF_TOKENS = 4096
SURE_EDGE = re.compile(r"[!-~](?=[ \n])")


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class TreeCodec:
    """Encodes and decodes texts by halves; equal to encoding each text in one go."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        import regex
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.token_bytes = {rank: token for token, rank in table.items()}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.leaf = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.encoding.encode_ordinary(text[start:end])
        cut = (start + end) // 2
        low, high = self._sure_before(text, start, cut), self._sure_after(text, cut, end)
        if high - low > self.leaf:  # hardly any white space: the matches themselves are the parts
            middle = self._encode_matches(text[low:high])
            return ((self._encode(text, start, low) if low > start else []) + middle
                    + (self._encode(text, high, end) if high < end else []))
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        return (self._drop(left, len(text[low:cut].encode()), at_end=True)
                + self.encoding.encode_ordinary(text[low:high])
                + self._drop(right, len(text[cut:high].encode()), at_end=False))

    @staticmethod
    def _sure_before(text: str, start: int, cut: int) -> int:
        """The last sure edge before the cut, looked for in growing windows; else the start."""
        width = 64
        while True:
            low = max(start, cut - width)
            edges = [m.end() for m in SURE_EDGE.finditer(text, low, cut)]
            if edges or low == start:
                return edges[-1] if edges else start
            width *= 4

    @staticmethod
    def _sure_after(text: str, cut: int, end: int) -> int:
        found = SURE_EDGE.search(text, cut, end)
        return found.end() if found else end

    def _drop(self, ids: list[int], n_bytes: int, at_end: bool) -> list[int]:
        """The ids without those of the outermost n_bytes; a sure edge is always between two tokens."""
        k = 0
        while n_bytes > 0:
            k += 1
            n_bytes -= len(self.token_bytes[ids[-k if at_end else k - 1]])
        return ids[:len(ids) - k] if at_end else ids[k:]

    def _encode_matches(self, text: str) -> list[int]:
        ids: list[int] = []
        for match in self.pattern.finditer(text):
            ids += self._encode_unbroken(match[0].encode())
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        return self.encoding._encode_single_piece(piece)

    def _encode_unbroken(self, piece: bytes) -> list[int]:
        """BPE of one match of the pattern, by halves if it is long."""
        if len(piece) <= self.leaf:
            return self._merge(piece)
        half = len(piece) // 2
        left, right = self._encode_unbroken(piece[:half]), self._encode_unbroken(piece[half:])
        width = 4
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            window = self._merge(self.decode(left[a:] + right[:b]))
            if (a == 0 or self._stable(left[a - 1], window[0])) and (b == len(right) or self._stable(window[-1], right[b])):
                return left[:a] + window + right[b:]
            width *= 2

    def _stable(self, first: int, second: int) -> bool:
        return self._merge(self.token_bytes[first] + self.token_bytes[second]) == [first, second]


def encode_batch(codec: TreeCodec, texts: pa.Array) -> pa.Array:
    """Ids as packed little-endian unsigned 32-bit integers, their number, and the decoded bytes."""
    packed, counts, decoded = [], [], []
    for text in texts:
        ids = codec.encode(text.as_py() or "")
        packed.append(np.array(ids, "<u4").tobytes())
        counts.append(len(ids))
        decoded.append(codec.decode(ids))
    return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(counts, pa.int64()),
                                       pa.array(decoded, pa.binary())], ["ids", "n_tokens", "decoded"])


def encode_texts(df: DataFrame, text: str | Column = "text", into: str = "tokens", ranks_path: str | None = None) -> DataFrame:
    """Add a struct column `into` (ids binary, n_tokens long, decoded binary) for each text.

    Every row is kept, with all its columns; a column named `into` is replaced. A null text counts as empty:
    no ids and no bytes. The rank table (about a megabyte) goes to the tasks with the function.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    codecs: list[TreeCodec] = []

    @F.arrow_udf("ids binary, n_tokens long, decoded binary")
    def encode(texts: pa.Array) -> pa.Array:
        if not codecs:
            codecs.append(TreeCodec(ranks.value))
        return encode_batch(codecs[0], texts)

    column = F.col(text) if isinstance(text, str) else text
    return df.withColumn(into, encode(column.cast("string")))
