"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

Turns are numbered by a dictionary.  Conversations, as sequences of numbers, are sorted and cut into
shards.  Each shard builds a ternary search tree, and the nodes on its borders, which neighbouring
shards may hold too, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketframe.session import stored

SHARD_TURNS = 1 << 17  # turns of one shard, unless a single conversation has more
ROOT = b""
NO_ENDS = hashlib.sha256().hexdigest()

# A shard yields its nodes, then one row with its first and last sequence.
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
BORDER = ["first_ids", "first_chars", "last_ids"]
SHARD = pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *COUNTS)), ("ends_sha256", pa.string()),
                   ("node", pa.binary()), ("parent", pa.binary()), *((c, pa.list_(pa.int64())) for c in BORDER)])


def _sequences(turns: DataFrame, conversations: DataFrame | None, job: str) -> DataFrame:
    """(conv_id, ids, chars): the number and the length in characters of each turn, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marks = stored(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.length(text).alias("chars"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)).alias("digest")), job)
    dictionary = stored(marks.select("digest").distinct().withColumn("id", F.monotonically_increasing_id()), job)
    rows = marks.join(dictionary, "digest").select("conv_id", F.struct("turn", "id", "chars").alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    return stored(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                  .select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").cast("array<long>").alias("chars")), job)


def _id_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Comma-joined conv_ids of each run of equal conversations in sorted rows."""
    for rows in batches:
        start = (rows["same"] != rows["same"].shift()).to_numpy().nonzero()[0]
        ids = rows.conv_id.astype(str).to_numpy()
        ends = [*start[1:], len(rows)]
        yield pd.DataFrame({"same": rows["same"].iloc[start], "conv_id": rows.conv_id.iloc[start],
                            "n": np.subtract(ends, start), "ids": [",".join(ids[a:b]) for a, b in zip(start, ends)]})


def _hashed_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per group of equal conversations; its id lists arrive in order and are hashed as they come."""
    same, first, n, digest = None, None, 0, None
    for rows in batches:
        out = []
        for key, conv_id, size, ids in zip(rows["same"], rows.conv_id, rows.n, rows.ids):
            if key == same:
                n += size
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    out.append((first, n, digest.hexdigest()))
                same, first, n, digest = key, conv_id, size, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["conv_id", "n", "ends"])
    if digest:
        yield pd.DataFrame([(first, n, digest.hexdigest())], columns=["conv_id", "n", "ends"])


def _distinct(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence: its smallest conv_id, the number of its conversations and their hash."""
    same = F.unhex(F.sha2(F.col("ids").cast("string").cast("binary"), 256))
    lists = (sequences.select("conv_id", same.alias("same")).repartitionByRange("same", "conv_id")
             .sortWithinPartitions("same", "conv_id").mapInPandas(_id_lists, "same binary, conv_id long, n long, ids string"))
    groups = (lists.repartition("same").sortWithinPartitions("same", "conv_id")
              .mapInPandas(_hashed_lists, "conv_id long, n long, ends string"))
    return sequences.join(groups, "conv_id")


def _medians(size: int) -> Iterator[int]:
    """All places below ``size``: the middle of every range before its halves, so that trees stay balanced."""
    ranges = deque([(0, size)])
    while ranges:
        a, b = ranges.popleft()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += ((a, middle), (middle + 1, b))


def _names(ids: list[int]) -> list[bytes]:
    """Names of the nodes on a path from the root, equal in all shards."""
    names = [ROOT]
    for i in ids:
        names.append(hashlib.blake2b(names[-1] + i.to_bytes(8, "little"), digest_size=16).digest())
    return names


def _rows(**columns: list) -> pa.RecordBatch:
    """Rows of a shard's result; columns not given are NULL."""
    size = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns.get(f.name, [None] * size), f.type) for f in SHARD], schema=SHARD)


def _shard(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Nodes of the trie over sorted sequences (conv_id, ids, chars, n, ends), and the shard's border.

    Nodes on the path of the first or last sequence have a name, and their children name their parent.
    """
    turn, chars, depth, parent = [0], [0], [0], [0]
    low, equal, high = [0], [0], [0]
    least, convs, ends = [None], [0], [NO_ENDS]
    tops = {}
    for place in _medians(len(rows)):
        conv_id, ids, lengths, n, digest = rows[place]
        node = 0
        for i, length in zip(ids, lengths):
            link, at = equal, node
            while found := link[at]:
                if turn[found] == i:
                    break
                link, at = (low if i < turn[found] else high), found
            else:
                found = link[at] = len(turn)
                for column, value in ((turn, i), (chars, length), (depth, depth[node] + 1), (parent, node), (low, 0), (equal, 0),
                                      (high, 0), (least, None), (convs, 0), (ends, NO_ENDS)):
                    column.append(value)
            node = found
        least[node], convs[node], ends[node], tops[place] = conv_id, n, digest, node

    size = len(turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):  # every node comes after its parent
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * chars[node]
        if node:
            up = parent[node]
            convs[up] += convs[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])

    name: list[bytes | None] = [None] * size
    for place in {0, len(rows) - 1}:
        node = tops[place]
        for key in reversed(_names(rows[place][1])):
            name[node], node = key, parent[node]
    yield _rows(conv_id=least, depth=depth, parent_conv_id=[None, *(least[p] for p in parent[1:])], n_convs=convs, n_children=children,
                n_leaves=leaves, saved_tokens=saved, ends_sha256=ends, node=name, parent=[None, *(name[p] for p in parent[1:])])
    yield _rows(first_ids=[rows[0][1]], first_chars=[rows[0][2]], last_ids=[rows[-1][1]])


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "chars", "n", "ends"))):
            if rows and size + len(row[1]) > shard_turns:
                yield from _shard(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[1])
    if rows:
        yield from _shard(rows)


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the nodes that two neighbouring shards share were counted too much or too little.

    Both shards count a shared node as its parent's child.  Each subtracts one conversation from the
    node's own before weighing it.  And where the first shard ends with a conversation that the second
    one continues, the first takes its end for a leaf.
    """
    for borders in batches:
        for last, first, chars in zip(borders.last_ids, borders.first_ids, borders.first_chars):
            size = min(len(last), len(first))
            differ = (last[:size] != first[:size]).nonzero()[0]
            common = int(differ[0]) if len(differ) else size
            names = _names(first[:common].tolist())
            lengths = np.append(0, chars[:common])
            yield pd.DataFrame({"node": names, "depth": range(common + 1), "n_convs": 0, "n_children": [-1] * common + [0],
                                "n_leaves": -int(common == len(last)), "saved_tokens": lengths[::-1].cumsum()[::-1]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening of d turns is a node of depth d; conversations that start with it are its members, and
    the root, without turns, has all of them.  ``conv_id`` is a node's smallest member and
    ``parent_conv_id`` its parent's (NULL for the root), so (conv_id, depth) names a node.  ``n_convs``
    counts members, ``n_children`` the next turns, ``n_leaves`` the childless nodes from here on.
    ``saved_tokens`` is the text that needn't be processed again: from here on, each node's further
    members times the characters of its last turn.  ``ends_sha256`` hashes the comma-joined ids of the
    members that end here.

    Turns are ordered by number, NULL first; of those that repeat a number the order is arbitrary but
    the same in equal conversations.  A NULL role or text counts as empty, and rows without a conv_id
    are left out.  ``conversations`` may name further conversations, which have no turns.  Without any
    conversation there is no node.  The turn numbers of one conversation are held by one task.
    """
    job = "prefix_trie"
    sequences = _distinct(_sequences(turns, conversations, job))
    parts = stored(sequences.repartitionByRange("ids").sortWithinPartitions("ids")
                   .mapInArrow(lambda rows: _shards(rows, shard_turns), from_arrow_schema(SHARD)), job)

    nodes = parts.where("depth is not null").drop(*BORDER)
    following = Window.orderBy("first_ids")  # one row per shard
    borders = (parts.where("first_ids is not null")
               .select("last_ids", *(F.lead(c).over(following).alias(c) for c in ("first_ids", "first_chars")))
               .where("first_ids is not null"))
    twice = borders.mapInPandas(_shared, "node binary, depth long, " + ", ".join(f"{c} long" for c in COUNTS))
    merged = stored(nodes.where("node is not null").unionByName(twice, allowMissingColumns=True)
                    .groupBy("node", "depth").agg(
                        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *(F.sum(c).alias(c) for c in COUNTS),
                        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256")), job)

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("node is null")
    return (inner.where("parent is null").select(columns)
            .unionAll(inner.where("parent is not null").drop("parent_conv_id").join(parents, "parent").select(columns))
            .unionAll(merged.join(parents, "parent", "left").select(columns)))
