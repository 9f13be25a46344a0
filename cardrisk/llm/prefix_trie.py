"""The trie of conversations that begin with the same turns, and what sharing these prefixes saves.

Every conversation becomes a path of turn digests.  The sorted paths are cut into
shards, and each shard's trie is encoded as balanced parentheses.  Other shards
can only share the nodes on a shard's first and last path, its spines.  All other
nodes are finished within the shard; the spines, with sums over what hangs on
them, are the paths of the next, much smaller round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardrisk.llm.parentheses import Parentheses, least_between, sums_before
from cardrisk.session import materialize

DIGEST_BYTES = 16
SHARD_TURNS = 1 << 15
#: A shard has so many paths at least and returns two, so every round has fewer.
SHARD_PATHS = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
NOBODY = np.iinfo(np.int64).max

_NODE = pa.struct(
    [
        *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")),
        ("ends_sha256", pa.string()),
        ("prefix", pa.binary()),
        ("parent_prefix", pa.binary()),
    ]
)
#: Sums over the finished subtrees that hang on each node of a spine, from the root on.
_SUMS = ("members", "children", "leaves", "saved")
_SPINE = pa.struct([("path", pa.binary()), ("conv_id", pa.int64()), *((name, pa.list_(pa.int64())) for name in ("sizes", "least", *_SUMS))])
_ENDS = pa.struct([("prefix", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
_KINDS = {"node": _NODE, "spine": _SPINE, "ends": _ENDS}
_DDL = (
    "node struct<conv_id: long, depth: long, parent_conv_id: long, n_convs: long, n_children: long, n_leaves: long, saved: long,"
    " ends_sha256: string, prefix: binary, parent_prefix: binary>,"
    " spine struct<path: binary, conv_id: long, sizes: array<long>, least: array<long>,"
    " members: array<long>, children: array<long>, leaves: array<long>, saved: array<long>>,"
    " ends struct<prefix: binary, first: long, ids: string>"
)


class LocalTrie(NamedTuple):
    """The distinct prefixes of sorted paths, in depth-first order."""

    places: list[np.ndarray]  # the nodes along each path, from the root on
    depths: np.ndarray
    parents: np.ndarray


def _common_turns(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // DIGEST_BYTES
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // DIGEST_BYTES


def local_trie(paths: list[bytes]) -> LocalTrie:
    places, depths, parents = [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    before, last, count = b"", np.zeros(1, np.int64), 1
    for path in paths:
        shared, turns = _common_turns(before, path), len(path) // DIGEST_BYTES
        last = np.concatenate((last[: shared + 1], np.arange(count, count + turns - shared)))
        depths.append(np.arange(shared + 1, turns + 1))
        parents.append(last[shared:-1])
        count += turns - shared
        places.append(last)
        before = path
    return LocalTrie(places, np.concatenate(depths), np.concatenate(parents))


def _prefixes(path: bytes) -> list[bytes]:
    """A digest of every prefix of the path, from the empty one on."""
    state = hashlib.md5()
    out = [state.digest()]
    for at in range(0, len(path), DIGEST_BYTES):
        state.update(path[at : at + DIGEST_BYTES])
        out.append(state.digest())
    return out


def _only(kind: str, rows: pa.Array) -> pa.RecordBatch:
    columns = [rows if name == kind else pa.nulls(len(rows), of) for name, of in _KINDS.items()]
    return pa.RecordBatch.from_arrays(columns, list(_KINDS))


def _lists(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _shard(rows: pa.Table, complete: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes and spines of the trie of sorted paths; a ``complete`` one has no spines."""
    first_round = "members" not in rows.column_names
    paths, ids = [x.as_py() for x in rows["path"]], rows["conv_id"].to_numpy()
    places, depths, parents = local_trie(paths)
    flat, ends, count = np.concatenate(places), np.array([x[-1] for x in places]), len(depths)
    size, least = np.zeros(count, np.int64), np.full(count, NOBODY)
    size[flat] = _lists(rows, "sizes")
    sums = {name: np.zeros(count, np.int64) for name in _SUMS}
    if first_round:
        np.add.at(sums["members"], ends, 1)
        np.minimum.at(least, ends, ids)
    else:
        np.minimum.at(least, flat, _lists(rows, "least"))
        for name, total in sums.items():
            np.add.at(total, flat, _lists(rows, name))

    tree = Parentheses(depths)
    close, nodes = tree.find_close(), np.arange(count)
    after = nodes + (close - tree.opens + 1) // 2
    within = lambda values: (lambda before: before[after] - before[nodes])(sums_before(values))
    least = least_between(least, nodes, after)
    n_convs = within(sums["members"])
    # A node without children here can still have finished ones.
    hidden = (after == nodes + 1) & (sums["children"] > 0)
    pairs = tree.leaves_before()
    n_leaves = pairs[close] - pairs[tree.opens] - within(hidden.astype(np.int64)) + within(sums["leaves"])
    own_saving = (n_convs - 1) * size
    saved = within(own_saving + sums["saved"])
    n_children = sums["children"] + np.bincount(parents[1:], minlength=count)

    spines = [] if complete else [places[0], places[-1]][: len(places)]
    is_open = np.zeros(count, bool)
    for spine in spines:
        is_open[spine] = True
    prefix = np.full(count, None, object)
    for i in range(len(paths)) if not first_round else {0, len(paths) - 1} if spines else ():
        prefix[places[i]] = _prefixes(paths[i])

    digests = np.full(count, NO_ENDS if first_round else None, object)
    if first_round:
        starts = np.flatnonzero(np.diff(ends, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(ends)]):
            text, node = ",".join(map(str, ids[start:stop].tolist())), ends[start]
            if is_open[node]:
                yield _only("ends", pa.array([{"prefix": prefix[node], "first": int(ids[start]), "ids": text}], _ENDS))
            else:
                digests[node] = hashlib.sha256(text.encode()).hexdigest()

    done = np.flatnonzero(~is_open)
    up = parents[done]
    unknown = is_open[up] | (done == 0)
    columns = [
        least[done], depths[done], pa.array(least[up], mask=unknown), n_convs[done], n_children[done], n_leaves[done], saved[done],
        pa.array(digests[done], pa.string()),
        pa.array(prefix[done] if not first_round else [None] * len(done), pa.binary()),
        pa.array(np.where(is_open[up], prefix[up], None), pa.binary()),
    ]
    if len(done):
        yield _only("node", pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_NODE)))

    if spines:
        below = np.flatnonzero(is_open)[1:]
        leaf = (after == nodes + 1) & ~hidden
        totals = {"members": n_convs, "children": n_children, "leaves": n_leaves - leaf, "saved": saved - own_saving}
        whole = {"members": n_convs, "children": np.ones(count, np.int64), "leaves": n_leaves, "saved": saved}
        for name, total in totals.items():
            np.subtract.at(total, parents[below], whole[name][below])
        shared = 0
        for path, i in zip(spines, (0, len(paths) - 1)):
            own = np.arange(len(path)) >= shared  # the last path leaves the shared nodes' sums to the first
            row = {"path": paths[i], "conv_id": int(ids[i]), "sizes": size[path], "least": least[path]}
            yield _only("spine", pa.array([row | {name: total[path] * own for name, total in totals.items()}], _SPINE))
            shared = _common_turns(paths[0], paths[-1]) + 1


def _encode(complete: bool, shard_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, size = [], 0, 0
        for batch in batches:
            lengths = pc.binary_length(batch.column("path")).to_numpy() // DIGEST_BYTES + 1
            start = 0
            for i, length in enumerate(lengths.tolist()):
                rows, size = rows + 1, size + length
                if not complete and rows >= SHARD_PATHS and size >= shard_turns:
                    yield from _shard(pa.Table.from_batches([*held, batch.slice(start, i + 1 - start)]), False)
                    held, rows, size, start = [], 0, 0, i + 1
            if start < len(lengths):
                held.append(batch.slice(start))
        if held:
            yield from _shard(pa.Table.from_batches(held), complete)

    return encode


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(prefix, SHA-256 of its ids) from its sorted parts, of which one is held at a time."""
    prefix, state = None, hashlib.sha256()
    done = lambda: pa.RecordBatch.from_arrays([pa.array([prefix], pa.binary()), pa.array([state.hexdigest()])], ["prefix", "found"])
    for batch in batches:
        for key, ids in zip(batch.column("prefix"), batch.column("ids")):
            if key.as_py() == prefix:
                state.update(b",")
            else:
                if prefix is not None:
                    yield done()
                prefix, state = key.as_py(), hashlib.sha256()
            state.update(ids.as_py().encode())
    if prefix is not None:
        yield done()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path of turn digests, code points of the text at each node) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 40).alias("start"), digest.alias("digest"), F.char_length(text).cast("long").alias("size"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        known = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        F.unhex(F.array_join("turns.digest", "")).alias("path"),
        "conv_id",
        F.concat(F.array(F.lit(0).cast("long")), F.col("turns.size")).alias("sizes"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations: a node of their prefix trie.

    ``turns`` has conv_id, turn, role and text.  A conversation is its rows in
    order of ``turn``, NULL first; rows that share a turn are ordered by role and
    text (by its first 40 characters, then by digest), so repeated rows are
    repeated turns.  A NULL role or text is empty.  Rows without conv_id belong to
    no conversation.  ``conversations`` (conv_id) can name further conversations,
    without turns.  Without any conversation there is no node.

    Returns ``conv_id`` (the smallest id of a conversation that begins so),
    ``depth`` in turns, ``parent_conv_id`` (the parent node's ``conv_id``, NULL for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in
    the subtree), ``saved`` (code points of text that the subtree's nodes spare by
    being stored once) and ``ends_sha256`` (SHA-256 of the comma-joined ids, in
    order, of the conversations that end here).  ``conv_id`` and ``depth``
    identify a node.

    A task holds one shard of ``shard_turns`` turns or sixteen conversations,
    24 bytes a turn; texts are only read to compute their digests.
    """
    seen = Observation()
    extent = [F.count(F.lit(1)).alias("paths"), F.coalesce(F.sum(F.array_size("sizes")), F.lit(0)).alias("turns")]
    paths = materialize(conversation_paths(turns, conversations).observe(seen, *extent), "conversation-paths")
    rounds = []
    while True:
        complete = seen.get["turns"] <= shard_turns or seen.get["paths"] <= SHARD_PATHS
        ranged = paths.repartition(1) if complete else paths.repartitionByRange("path", "conv_id")
        seen = Observation()
        found = ranged.sortWithinPartitions("path", "conv_id").mapInArrow(_encode(complete, shard_turns), _DDL)
        spines = F.count("spine").alias("paths"), F.coalesce(F.sum(F.array_size("spine.sizes")), F.lit(0)).alias("turns")
        rounds.append(materialize(found.observe(seen, *spines), "trie-round"))
        if complete:
            break
        paths = rounds[-1].where(F.col("spine").isNotNull()).select("spine.*")
    nodes = [found.where(F.col("node").isNotNull()).select("node.*") for found in rounds]
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    if len(rounds) == 1:
        return nodes[0].select(*columns)

    parts = rounds[0].where(F.col("ends").isNotNull()).select("ends.*").repartition("prefix").sortWithinPartitions("prefix", "first")
    merged = nodes[1]
    for more in nodes[2:]:
        merged = merged.unionByName(more)
    ends = F.coalesce("ends_sha256", "found", F.lit(NO_ENDS))
    merged = merged.join(parts.mapInArrow(_hash_ends, "prefix binary, found string"), "prefix", "left").withColumn("ends_sha256", ends).drop("found")
    parents = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("spine_conv_id"))
    everything = nodes[0].unionByName(merged).join(parents, "parent_prefix", "left")
    return everything.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spine_conv_id")).select(*columns)
