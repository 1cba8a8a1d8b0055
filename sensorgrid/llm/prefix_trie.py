"""A trie of conversations: which openings they share, and how many tokens a shared prefix would save.

Conversations are sorted by the digests of their turns, so all that start alike
stand together.  Runs of them are worked on by themselves: from the number of
turns that neighbours share, a sparse table gives the least of any range, and
every prefix of every conversation finds its first and last member by two binary
searches, each on its own.  In this order a subtree is a range as well, so sums
over subtrees are differences of running totals.

Prefixes that reach the edge of a run may go on in the next one.  These few, at
most two paths a run, are merged by a digest of the prefix at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.words import repeat_ranges
from sensorgrid.sources.workspace import cut_lineage

#: Conversations, and turns, that a task works on at once; one longer conversation stands alone.
RUN_ROWS, RUN_TURNS = 1 << 15, 1 << 20

_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "key binary, parent_key binary, last_tokens long, ending array<long>"
)
_NAMES = [field.split()[0] for field in _NODES.split(", ")]


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn; turns are ordered by number (null first), then role and text."""
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("one"))
    ordered = F.transform(F.sort_array(F.collect_list("one")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns"))


class RangeMinimum:
    """Least values of ranges; row k of the table covers ranges of 2**k."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > 1 << (len(self.rows) - 1):
            half = 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            here = level == k
            out[here] = np.minimum(row[first[here]], row[last[here] - (1 << k) + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place around ``at`` up to which all values between neighbours are at least ``depth``.

        Value i belongs to the neighbours i - 1 and i.
        """
        first, last, n = at.copy(), at.copy(), len(self.rows[0])
        for k in reversed(range(len(self.rows))):
            wide, row = 1 << k, self.rows[k]
            on = np.flatnonzero(last + wide < n)
            on = on[row[last[on] + 1] >= depth[on]]
            last[on] += wide
            on = np.flatnonzero(first - wide >= 0)
            on = on[row[first[on] - wide + 1] >= depth[on]]
            first[on] -= wide
        return first, last


def shared_turns(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many leading turns each conversation shares with the one before; 0 for the first."""
    sizes = np.diff(offsets)
    both = np.append(0, np.minimum(sizes[1:], sizes[:-1])) if len(sizes) else sizes
    rows, place = np.repeat(np.arange(len(both)), both), repeat_ranges(np.zeros(len(both), np.int64), both)
    differ = np.flatnonzero((turns[offsets[rows] + place] != turns[offsets[rows - 1] + place]).any(axis=1))
    changed, first = np.unique(rows[differ], return_index=True)
    both[changed] = place[differ[first]]
    return both


def _keys(turns: np.ndarray) -> list[bytes]:
    """A digest of each prefix of one conversation, from no turn to all."""
    state = md5()
    keys = [state.digest()]
    for turn in turns:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def _ids_digest(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def run_nodes(ids: np.ndarray, turns: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """Trie nodes of one sorted run.  Those at its edges have a ``key`` and sums over the nodes without one."""
    sizes, n = np.diff(offsets), len(ids)
    shared = shared_turns(turns, offsets)
    ranges, smallest = RangeMinimum(shared), RangeMinimum(ids)
    # Every prefix of every conversation, the empty one included, looks for its members.
    row, depth = np.repeat(np.arange(n), sizes + 1), repeat_ranges(np.zeros(n, np.int64), sizes + 1)
    first, last = ranges.extents(row, depth)
    starts = np.append(0, np.cumsum(sizes + 1))
    own = first == row
    number = np.cumsum(own) - 1
    node = number[starts[first] + depth]  # of each prefix: the node it stands for
    parent = np.where(depth > 0, node[np.arange(len(node)) - 1], -1)[own]
    ending = np.bincount(node[starts[1:] - 1], minlength=own.sum())
    after = np.searchsorted(row[own], last[own], side="right")
    first, last, depth = first[own], last[own], depth[own]

    edge = (first == 0) | (last == n - 1)
    count = last - first + 1
    size = np.where(depth > 0, tokens[np.minimum(offsets[first] + depth - 1, max(len(tokens) - 1, 0))] if len(tokens) else 0, 0)
    inner = np.flatnonzero(~edge)
    children = np.bincount(parent[inner], minlength=len(parent))
    here = np.arange(len(parent))

    def subtree(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.where(edge, 0, values)))
        return total[after] - total[here]

    least = smallest.least(first, last)
    keys = {conversation: _keys(turns[offsets[conversation] : offsets[conversation + 1]]) for conversation in {0, n - 1}}
    key = [keys[0 if f == 0 else n - 1][d] if e else None for e, f, d in zip(edge.tolist(), first.tolist(), depth.tolist())]
    above = [key[p] if p >= 0 else None for p in parent.tolist()]
    nothing = _ids_digest(ids[:0])
    digests = [None if e else _ids_digest(ids[f : f + c]) if c else nothing for e, f, c in zip(edge.tolist(), first.tolist(), ending.tolist())]
    ends = [ids[f : f + c] if e and c else None for e, f, c in zip(edge.tolist(), first.tolist(), ending.tolist())]
    parents = pa.array(least[parent], mask=(parent < 0) | edge[parent])
    numbers = [count, children, subtree(children == 0), subtree((count - 1) * size)]
    columns = [pa.array(least), pa.array(depth), parents, *map(pa.array, numbers), pa.array(digests, pa.string())]
    columns += [pa.array(key, pa.binary()), pa.array(above, pa.binary()), pa.array(size), pa.array(ends, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _runs(most_rows: int):
    """Cut sorted conversations into runs and give the nodes of each."""

    def nodes(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        paths = rows.column("path").to_pylist()
        turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
        tokens = rows.column("tokens").combine_chunks().flatten().to_numpy()
        return run_nodes(rows.column("id").to_numpy(), turns, tokens, np.append(0, np.cumsum([len(p) // 16 for p in paths])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_rows, n_turns = [], 0, 0
        for batch in batches:
            sizes = np.diff(batch.column("tokens").offsets.to_numpy())
            start = 0
            for place, size in enumerate(sizes.tolist()):
                if n_rows and (n_rows == most_rows or n_turns + size > RUN_TURNS):
                    yield nodes([*held, batch.slice(start, place - start)])
                    held, n_rows, n_turns, start = [], 0, 0, place
                n_rows, n_turns = n_rows + 1, n_turns + size
            held.append(batch.slice(start))
        if n_rows:
            yield nodes(held)

    return run


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over ids that come in order, however many."""
    key, state = None, None
    give = lambda: pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        for new, ids in zip(batch.column("key").to_pylist(), batch.column("ending")):
            text = ",".join(map(str, ids.values.to_pylist())).encode()
            if new == key:
                state.update(b"," + text)
            else:
                if state is not None:
                    yield give()
                key, state = new, sha256(text)
    if state is not None:
        yield give()


def _merged(parts: DataFrame) -> DataFrame:
    """Nodes that several runs share, made whole."""
    total = lambda *columns: [F.sum(c).alias(c) for c in columns]
    nodes = parts.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("last_tokens").alias("last_tokens"), *total("n_convs", "n_children", "n_leaves", "saved_tokens")
    )
    nodes = cut_lineage(nodes, "shared-nodes")
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    # Each node's own share goes up to all above it; the distance doubles every time.
    own = (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("last_tokens")).alias("saved")
    sums = cut_lineage(nodes.select("key", F.col("parent_key").alias("up"), *own), "shared-sums")
    reach, deepest = 1, nodes.agg(F.max("depth")).first()[0] or 0
    while reach <= deepest:
        given = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        next_up = sums.select(F.col("key").alias("up"), F.col("up").alias("next"))
        sums = sums.join(given, "key", "left").join(next_up, "up", "left")
        more = [(F.col(c) + F.coalesce(g, F.lit(0))).alias(c) for c, g in (("leaves", "l"), ("saved", "s"))]
        sums = cut_lineage(sums.select("key", F.col("next").alias("up"), *more), "shared-sums")
        reach *= 2
    pieces = parts.where("ending IS NOT NULL").select("key", "ending").repartition("key").sortWithinPartitions("key", F.col("ending")[0])
    nodes = nodes.join(sums.select("key", "leaves", "saved"), "key").join(pieces.mapInArrow(_digest_ends, "key binary, ends_sha256 string"), "key", "left")
    return nodes.select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", run_rows: int = RUN_ROWS) -> DataFrame:
    """One row for each distinct sequence of leading turns, from the empty one (depth 0) on.

    Turns are structs with ``role`` and ``text``; null counts as empty, and a null
    list as no turns.  Columns: conv_id (the least of those that start so), depth,
    parent_conv_id (null at the top), n_convs, n_children, n_leaves (ends of the
    subtree), saved_tokens (characters of turns that needn't be read again if every
    shared prefix of the subtree is kept), ends_sha256 (digest of the ids of
    conversations that end here).  A repeated row counts as one more conversation.
    A conversation's digests, 16 bytes a turn, must fit in a task.  No
    conversations give no rows.
    """
    text = lambda turn, field: F.coalesce(turn[field], F.lit(""))
    mark = lambda t: F.md5(F.concat(F.octet_length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")))
    turns = F.coalesce(F.col(turns_col), F.array())
    rows = conversations.select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, mark), "")).alias("path"),
        F.transform(turns, lambda t: F.char_length(text(t, "text")).cast("long")).alias("tokens"),
    )
    found = rows.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(_runs(run_rows), _NODES)
    found = cut_lineage(found, "trie-nodes")
    shared = cut_lineage(_merged(found.where("key IS NOT NULL")), "shared-nodes")
    named = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = _NAMES[:8]
    inner = found.where("key IS NULL").join(named, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    outer = shared.join(named, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    return inner.select(*columns).unionByName(outer.select(*columns))
