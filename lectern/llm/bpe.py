"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks, each split into pre-tokens on its
own. Where the boundaries of two neighbouring chunks agree again inside their
overlap, the chunks are stitched, and the pieces between stitches are encoded
one by one. The result equals encoding the text in one go, while no step looks
at more than a chunk. Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files: each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 16_384, 1_024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (one base64 token and its id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _always_starts(text: str, at: int) -> bool:
    """Whether a pre-token starts at ``at`` whatever stands around: at white space after anything
    else, and at anything but a letter after a letter. Characters that are new to Unicode may
    count as letters or not."""
    before, own = text[at - 1], text[at]
    return own in " \n" and not before.isspace() or before.isalpha() and not own.isalpha() and unicodedata.category(own) != "Cn"


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Parts of ``text`` that can be encoded independently of each other."""
    def boundaries(start: int, end: int) -> set[int]:
        return {start + m.start() for m in regex.finditer(PATTERN, text[start:end])}

    begin, known = 0, boundaries(0, chunk + overlap) if len(text) > chunk else set()
    for start in range(chunk, len(text), chunk):
        own = boundaries(start, start + chunk + overlap)
        stitch = next((p for p in range(start + 1, min(start + overlap, len(text)))
                       if p in own and p in known and _always_starts(text, p)), None)
        known = own
        if stitch is not None:  # otherwise the piece goes on through the next chunk
            yield text[begin:stitch]
            begin = stitch
    yield text[begin:]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids``: the token ids of each text as little-endian unsigned 32-bit integers.

    One row per row of ``docs``. Strings of special tokens are ordinary text.
    A null text counts as empty and has no tokens. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

        def ids(text: str) -> bytes:
            parts = [coder.encode_ordinary(p) for p in pieces(text)]
            return b"".join(np.array(p, "<u4").tobytes() for p in parts)

        for batch in batches:
            yield from _mapped(batch, lambda text: ids(text.as_py() or ""), "ids")

    out = _run(docs, run, id_col, text_col, "ids")
    return out.select("id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode(tokens: DataFrame, ranks: dict[bytes, int], id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``id, data``: the bytes that the token ids of :func:`encode` stand for; null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            yield from _mapped(batch, lambda ids: b"".join(
                map(table.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())), "data")

    return _run(tokens, run, id_col, ids_col, "data")


def _mapped(batch: pa.RecordBatch, change: Callable, name: str) -> Iterator[pa.RecordBatch]:
    """``batch`` with its second column changed, some rows at a time to keep little in memory."""
    for at in range(0, batch.num_rows, 256):
        part = batch.slice(at, 256)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(change, part.column(1)), pa.binary())], ["id", name])


def _run(rows: DataFrame, run: Callable, id_col: str, value_col: str, name: str) -> DataFrame:
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col).alias("id"), F.col(value_col).alias("value")).mapInArrow(
        run, f"id {kind}, {name} binary")
