"""Token counts of whole texts without encoding every word anew.

Byte-level BPE splits a text into pre-tokens and encodes each on its own. A
space after anything but white space always starts a pre-token, so a text can be
cut there into words whose lengths in tokens add up. Tasks look each length up
in two tiers: a compact table of frequent words that every worker gets by
broadcast, and the worker's own cache, which encodes a word only when it first
meets it. No word is ever shuffled, and the texts are read once.

A vocabulary is learned by frequency, so its whole words are the frequent ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Lengths that a worker remembers besides the frequent ones, and the longest word it remembers.
CACHED, LONGEST = 500_000, 64
#: Characters of a long text that are split at a time.
SLICE = 1 << 20


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the vocabulary's whole words, as they are after a space."""
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=True)
    words = sorted({word for e in entries if (word := e.strip()) and "�" not in word and " " not in word})
    found = tokenizer.encode_batch([f" {word}" for word in words], add_special_tokens=False)
    return {word: len(tokens) for word, tokens in zip(words, found, strict=True)}


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens``: the UTF-8 length of each text and its length in tokens.

    ``tokenizer_json`` is the content of the ``tokenizer.json`` of a byte-level
    BPE without normaliser. The string of a special token inside a text counts as
    one token, as the tokenizer treats it by default; none are added around it.
    One row per row of ``docs``, repeated ones included; a null text counts as
    empty and has no tokens. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = list(tokenizer.get_added_tokens_decoder().values())
    steps = json.loads(tokenizer_json)
    if ((steps["pre_tokenizer"] or {}).get("type") != "ByteLevel" or steps["pre_tokenizer"]["add_prefix_space"]
            or steps["normalizer"] or any(t.lstrip or t.rstrip or t.single_word for t in added)):
        raise ValueError("not a byte-level BPE that encodes words independently of each other")
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, [t.content for t in added], frequent_lengths(tokenizer)))

    class Lengths(dict):
        """Token counts of words after a space: the frequent ones, and those met so far."""

        def __init__(self, encode, frequent: dict[str, int]):
            super().__init__(frequent)
            self.encode, self.frequent = encode, frequent

        def __missing__(self, word: str) -> int:
            length = len(self.encode(f" {word}", add_special_tokens=False))
            if len(word) <= LONGEST:
                if len(self) >= len(self.frequent) + CACHED:
                    self.clear()
                    self.update(self.frequent)
                self[word] = length
            return length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, special, frequent = shared.value
        encode = Tokenizer.from_str(source).encode
        length = Lengths(encode, frequent).__getitem__
        word_end, marks = re.compile(r"(?<=\S) "), re.compile("|".join(map(re.escape, special)) or r"(?!)")

        def slices(text: str) -> Iterator[str]:
            begin = 0
            while len(text) - begin > SLICE and (cut := word_end.search(text, begin + SLICE)):
                yield text[begin:cut.start()]
                begin = cut.start()
            yield text[begin:]

        def tokens(text: str) -> int:
            count = -1
            for part in marks.split(text):
                count += 1  # the special token between two parts
                for piece in slices(part):
                    first, *words = word_end.split(piece)
                    count += len(encode(first, add_special_tokens=False)) + sum(map(length, words))
            return count

        for batch in batches:
            counts = [tokens(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), size.alias("n_bytes")).mapInArrow(
        run, f"id {kind}, n_bytes long, n_tokens long")
