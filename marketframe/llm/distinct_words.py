"""Byte-pair encoding and decoding of a corpus through one table of its distinct words.

White space never survives the vocabulary's normalisation and no piece spans it, so the ids of a
text are the ids of its words, one after another.  Ordinary words are split further, into runs of
letters, digits and punctuation in lower case, which are encoded alone too and repeat far more often;
below, words means these.  Texts are split in chunks; a chunk keeps each of
its words once, and its texts as positions in that list.  Every distinct word of the corpus is then
encoded once, together with the others in its range of hashes, and the ids return to the chunks that
hold the word.  A word as common as "the" so travels once per chunk, not once per occurrence, and no
text does.

Most words of a real corpus are rare, so the lists of words are about as long as the texts' own
vocabulary grows.  They travel as compressed lists, many words to a row: a row for each word would take
several times the space of the word itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.bpe import PIECE, PLAIN, WORD, _read, word_table
from marketframe.session import stored_by

JOB = "distinct_words"
CHUNK_CHARS = 8_000_000       # text whose words are listed together
RANGE_WORDS = 1_000_000       # listed words that are encoded together
ENCODED_AT_ONCE = 10_000
CHUNKS = "chunk long, doc_ids array<long>, sizes binary, places binary, n_words long, words binary"
LISTS = "chunk long, range long, words binary"
FOUND = "chunk long, range long, sizes binary, ids binary"


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte plane by byte plane, which compresses well since most are small."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).reshape(-1).view("<u4")


def _pack_words(words: list[bytes]) -> bytes:
    """Words hold no white space, so a line break separates them."""
    return zlib.compress(b"\n".join(words), 1)


def _unpack_words(packed: bytes) -> list[bytes]:
    joined = zlib.decompress(packed)
    return joined.split(b"\n") if joined else []


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _words(text: str) -> list[str]:
    """The parts of a text between white spaces that are encoded alone; what may hold a special token stays whole."""
    return PIECE.findall(text.lower()) if PLAIN.fullmatch(text) and "<|" not in text else [text]


def _split(chunk_chars: int) -> Callable:
    """A row for each chunk: its texts as places in the list of its words, which is in order of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chars, index, known, doc_ids, places = TaskContext.get().partitionId() << 32, 0, {}, {}, [], []

        def finished() -> pa.RecordBatch:
            words = [w.encode() for w in index]
            order = np.argsort(_hashes(words), kind="stable")
            place = np.empty(len(words), "<u4")
            place[order] = np.arange(len(words))
            row = (chunk, doc_ids, _pack(np.array([len(p) // 4 for p in places])), _pack(place[np.frombuffer(b"".join(places), "<u4")]),
                   len(words), _pack_words([words[i] for i in order]))
            types = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)],
                                              ["chunk", "doc_ids", "sizes", "places", "n_words", "words"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                spaced = WORD.findall(text)
                for part in spaced:
                    if part not in known:
                        known[part] = np.array([index.setdefault(w, len(index)) for w in _words(part)], "<u4").tobytes()
                doc_ids.append(doc_id)
                places.append(b"".join(map(known.__getitem__, spaced)))
                chars += len(text)
                if chars >= chunk_chars:
                    yield finished()
                    chunk, chars, index, known, doc_ids, places = chunk + 1, 0, {}, {}, [], []
        if doc_ids:
            yield finished()

    return run


def _deal(ranges: int) -> Callable:
    """Cut each chunk's list of words where the next of ``ranges`` equal ranges of hashes starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["words"].to_pylist()):
                words = _unpack_words(packed)
                found, starts = np.unique(_hashes(words) * np.uint64(ranges) >> np.uint64(32), return_index=True)
                lists = [_pack_words(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])]
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(lists), pa.int64()), pa.array(found.astype(np.int64)),
                                                  pa.array(lists, pa.binary())], ["chunk", "range", "words"])

    return run


def _encode(vocabulary: str) -> Callable:
    """Encode each distinct word of a range once; every chunk's list gets the ids of its words, in its order."""
    def run(lists: pa.Table) -> pa.Table:
        tokenizer = word_table(vocabulary).tokenizer
        asked = [_unpack_words(packed) for packed in lists["words"].to_pylist()]
        distinct = list({word for words in asked for word in words})
        ids: dict[bytes, bytes] = {}
        for start in range(0, len(distinct), ENCODED_AT_ONCE):
            part = distinct[start:start + ENCODED_AT_ONCE]
            for word, found in zip(part, tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
                ids[word] = np.array(found.ids, "<u4").tobytes()
        sizes, joined = [], []
        for words in asked:
            each = [ids[word] for word in words]
            sizes.append(_pack(np.array([len(found) // 4 for found in each])))
            joined.append(_pack(np.frombuffer(b"".join(each), "<u4")))
        return pa.table({"chunk": lists["chunk"], "range": lists["range"], "sizes": pa.array(sizes, pa.binary()),
                         "ids": pa.array(joined, pa.binary())})

    return run


def _join(vocabulary: str) -> Callable:
    """The ids and decoded text of one chunk's texts from the ids of its words."""
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        table, found = word_table(vocabulary), found.sort_by("range")
        sizes = np.concatenate([np.empty(0, "<u4"), *map(_unpack, found["sizes"].to_pylist())]).astype(np.int64)
        ids = np.concatenate([np.empty(0, "<u4"), *map(_unpack, found["ids"].to_pylist())])
        starts = np.cumsum(sizes) - sizes
        out = []
        for doc_ids, lengths, packed in zip(*(texts[name].to_pylist() for name in ("doc_ids", "sizes", "places"))):
            places, end = _unpack(packed), 0
            for doc_id, length in zip(doc_ids, _unpack(lengths).tolist()):
                own, end = places[end:end + length], end + length
                n = sizes[own]
                at = np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                encoded = ids[at].tobytes()
                out.append((doc_id, encoded, table.decode(encoded)))
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"doc_id": pa.array(columns[0], pa.int64()), "ids": pa.array(columns[1], pa.binary()),
                         "decoded": pa.array(columns[2], pa.string())})

    return run


def round_trip(docs: DataFrame, vocabulary_path: str, chunk_chars: int = CHUNK_CHARS, range_words: int = RANGE_WORDS) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and decoded text of every row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored.  The ids equal the vocabulary's own
    encoding without added special tokens.  NULL and blank texts give empty values, and rows that
    repeat an id or a text each give a row.  About ``range_words`` listed words are encoded together.
    """
    vocabulary = _read(vocabulary_path)
    chunks = stored_by(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
                       .mapInArrow(_split(chunk_chars), CHUNKS), "chunk", JOB)
    ranges = 1 + (chunks.agg(F.sum("n_words")).first()[0] or 0) // range_words
    found = (chunks.where("n_words > 0").select("chunk", "words").mapInArrow(_deal(ranges), LISTS)
             .groupBy("range").applyInArrow(_encode(vocabulary), FOUND))
    return (chunks.select("chunk", "doc_ids", "sizes", "places").groupBy("chunk").cogroup(found.groupBy("chunk"))
            .applyInArrow(_join(vocabulary), "doc_id long, ids binary, decoded string"))
