"""Byte-pair encoding and decoding through a table of distinct words.

White space never survives this vocabulary's normalisation and no piece spans it, so the ids of a
text are the ids of its words, one after another.  Each Python worker therefore keeps a table from
word to ids: Spark deals out the documents, a worker splits them, encodes every word that its table
lacks once, and joins the ids back by position.  Common words fill most of any text, so nearly every
position is a lookup.  Decoding joins each id to its piece in the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything but the characters with the Unicode property White_Space.
WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Words of plain Latin letters, digits and ASCII punctuation, which compose and fold in one way only,
# and the pieces that the vocabulary's split pattern makes of them in lower case.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")
TABLE_WORDS = 300_000      # words, and pieces, a worker remembers before it starts a new table
SLICE_CHARS = 1_000_000    # text split at a time


def vocabulary_file(folder: str | None = None) -> str:
    """The word vocabulary's path in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTable:
    """Word to ids (unsigned 32-bit little-endian), filled as words are met."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None:
            raise ValueError("only vocabularies without a decoder are joined piece by piece")
        size = self.tokenizer.get_vocab_size()
        self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[str, bytes] = {}
        self.piece_ids: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Add the words' ids; words that differ in case or punctuation share their pieces' ids."""
        if len(self.ids) + len(words) > TABLE_WORDS:
            self.ids = {}
        new = [w for w in words if w not in self.ids]
        split = [PIECE.findall(w.lower()) if PLAIN.fullmatch(w) and not ("<|" in w and any(s in w for s in self.special))
                 else [w] for w in new]
        pieces = {p for parts in split for p in parts}
        if len(self.piece_ids) + len(pieces) > TABLE_WORDS:
            self.piece_ids = {}
        unknown = [p for p in pieces if p not in self.piece_ids]
        for start in range(0, len(unknown), 10_000):
            part = unknown[start:start + 10_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.piece_ids[piece] = np.array(found.ids, "<u4").tobytes()
        for word, parts in zip(new, split):
            self.ids[word] = b"".join(map(self.piece_ids.__getitem__, parts))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= SLICE_CHARS):
                chars += len(texts[end])
                end += 1
            split = [WORD.findall(t) for t in texts[start:end]]
            self.learn({w for words in split for w in words})
            for words in split:
                yield b"".join(map(self.ids.__getitem__, words))
            start = end

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def word_table(vocabulary: str) -> WordTable:
    """The worker's table; it outlives a task, so the next one starts with the common words."""
    return WordTable(vocabulary)


def encode(text: Column, vocabulary_path: str) -> Column:
    """Token ids of whole texts as little-endian unsigned 32-bit integers in one binary value.

    The result equals the vocabulary's own encoding without added special tokens; a special token
    written out in a text becomes its id.  NULL and blank texts give an empty value.
    """
    vocabulary = _read(vocabulary_path)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_table(vocabulary)
        for texts in batches:
            yield pd.Series(list(table.encode(texts.fillna("").tolist())), dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text of encoded ids: their pieces joined by spaces; special tokens are kept."""
    vocabulary = _read(vocabulary_path)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_table(vocabulary)
        for values in batches:
            yield pd.Series([table.decode(v or b"") for v in values], dtype=object)

    return text(ids)


def round_trip(text: Column, vocabulary_path: str) -> Column:
    """``encode`` and ``decode`` of whole texts in one pass: a struct of ``ids`` and ``decoded``."""
    vocabulary = _read(vocabulary_path)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = word_table(vocabulary)
        for texts in batches:
            ids = list(table.encode(texts.fillna("").tolist()))
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series(list(map(table.decode, ids)), dtype=object)})

    return both(text)
