"""Near copies by the Jaccard similarity of word n-grams, joined over prefix trees.

Two texts are linked when their sets of n-grams have a similarity of at least
``percent`` / 100. The join is exact. It goes from sets to links like this:

1. Equal sets share an id made from their content, so exact copies, however
   many, are one node from here on.
2. All n-grams have one global order: a part chosen by hash comes first, the
   rarest of it ahead, counted over all documents. Two linked sets must share an
   n-gram among the first ``size - required + 1`` of each. Most documents have
   that many n-grams of their own and are done here.
3. Sets that share such an n-gram, directly or over others, form a candidate
   group. Only these few documents are read again.
4. Within a group, sets are stored in prefix trees, one for each component
   found so far. A new set visits the trees with which it shares some of its rarest
   n-grams within the group. It walks a tree once for all sets that share a branch,
   leaves branches whose remaining length can't reach the required overlap, and
   stops at the first link, since one is enough to join the component.

Groups with more n-grams than a task should hold are cut into blocks, and every
pair of blocks is joined in a task of its own.

Null and empty texts have no n-grams and no links. A text shorter than n words
has one n-gram, all its words. A null id is never a component's id unless all its
ids are null. Rows that repeat an id are judged by their own text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.llm.components import connected_components
from flowlane.llm.shingles import Shingler
from flowlane.llm.staging import materialize, small_batches, with_row_numbers

#: Candidate documents up to this many are sent to all tasks (32 bytes each), beyond it they are joined by a shuffle.
SMALL_TABLE_ROWS = 1_000_000
#: N-grams that one task holds at once.
BLOCK_NGRAMS = 8_000_000
#: Rare n-grams that two sets must share before they are compared.
SHARED = 5


def required_overlap(total: int, percent: int) -> int:
    """The least intersection of two sets with ``total`` elements in sum: i / (total - i) >= percent / 100."""
    return -(-percent * total // (100 + percent))


def set_id(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


# -- the prefix tree -------------------------------------------------------------


class _Branch:
    """A run of n-grams that all sets below share, with the sizes of the smallest and largest of them."""

    __slots__ = ("run", "children", "ends", "smallest", "largest")

    def __init__(self, run: np.ndarray, size: int, ends: bool):
        self.run, self.children, self.ends, self.smallest, self.largest = run, {}, ends, size, size


class PrefixTree:
    """Sets of ordered n-gram numbers; finds whether any is similar to a given one."""

    def __init__(self, percent: int):
        self.percent, self.root, self.members = percent, _Branch(np.zeros(0, np.int64), 1 << 60, False), []
        self.root.largest = 0

    def add(self, ngrams: np.ndarray) -> None:
        self.members.append(ngrams)
        at, node, size = 0, self.root, len(ngrams)
        while True:
            node.smallest, node.largest = min(node.smallest, size), max(node.largest, size)
            if at == size:
                node.ends = True
                return
            child = node.children.get(int(ngrams[at]))
            if child is None:
                node.children[int(ngrams[at])] = _Branch(ngrams[at:], size, True)
                return
            length = min(len(child.run), size - at)
            different = np.flatnonzero(child.run[:length] != ngrams[at : at + length])
            shared = int(different[0]) if len(different) else length
            if shared < len(child.run):  # cut the branch in two
                upper = _Branch(child.run[:shared], size, False)
                upper.smallest, upper.largest = child.smallest, child.largest
                child.run = child.run[shared:]
                upper.children[int(child.run[0])] = child
                node.children[int(ngrams[at])] = child = upper
            at, node = at + shared, child

    def has_similar(self, ngrams: np.ndarray, member: np.ndarray) -> bool:
        """``member`` says of every n-gram number whether the set has it."""
        size, percent = len(ngrams), self.percent
        stack = [(c, 0, 0) for c in self.root.children.values()]
        while stack:
            node, overlap, depth = stack.pop()
            if percent * size > 100 * node.largest or percent * node.smallest > 100 * size:
                continue
            overlap += int(np.count_nonzero(member[node.run]))
            depth += len(node.run)
            if node.ends and overlap >= required_overlap(size + depth, percent):
                return True
            if not node.children:
                continue
            left = size - int(np.searchsorted(ngrams, node.run[-1], "right"))
            if overlap + min(left, node.largest - depth) >= required_overlap(size + max(node.smallest, overlap), percent):
                stack += [(c, overlap, depth) for c in node.children.values()]
        return False


def link_sets(sets: list[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """(set, a set of the same component) for each set, given distinct ids and their sorted n-grams.

    A set visits only the trees of components that have SHARED of its rarest
    ``size - required + SHARED`` n-grams among their own rarest, as every similar
    set must, so unlike sets hardly ever meet.
    """
    tokens, numbers, counts = np.unique(np.concatenate([s for _, s in sets]), return_inverse=True, return_counts=True)
    # Frequent n-grams first: near copies then share long branches, and a set's rarest n-grams are its last.
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(tokens))
    numbers, member, at = rank[numbers], np.zeros(len(tokens), bool), 0
    repeated = int(np.count_nonzero(counts > 1))
    trees: dict[int, list[PrefixTree]] = {}
    joined: dict[int, int] = {}
    having: dict[int, set[int]] = {}  # rare n-gram: components with it

    def component(key: int) -> int:
        while key in joined:
            if joined[key] in joined:
                joined[key] = joined[joined[key]]
            key = joined[key]
        return key

    for key, ngrams in sets:
        own = np.sort(numbers[at : at + len(ngrams)])
        at += len(ngrams)
        required = required_of_one(len(own), percent)
        rare = own[max(0, required - SHARED) : np.searchsorted(own, repeated)].tolist()
        met: Counter[int] = Counter()
        for ngram in rare:
            having[ngram] = {component(k) for k in having.get(ngram, ())}
            met.update(having[ngram])
        member[own] = True
        linked = [k for k, shared in met.items() if shared >= min(SHARED, required) and any(t.has_similar(own, member) for t in trees[k])]
        member[own] = False
        root = max(linked, key=lambda k: len(trees[k][0].members), default=key)
        merged = sorted((t for k in linked for t in trees.pop(k)), key=lambda t: -len(t.members)) or [PrefixTree(percent)]
        merged[0].add(own)
        for small in [t for t in merged[1:] if len(t.members) < 64]:
            for ngrams_of in small.members:
                merged[0].add(ngrams_of)
            merged.remove(small)
        trees[root] = merged
        joined.update((k, root) for k in linked if k != root)
        for ngram in rare:
            having[ngram].add(root)
        yield key, root
        yield from ((k, root) for k in linked if k != root)


# -- tasks -----------------------------------------------------------------------


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (v.as_py() or b"" for v in column.cast(pa.binary()))


def _longs(values: list[np.ndarray] | np.ndarray) -> pa.Array:
    joined = np.concatenate(values) if isinstance(values, list) and values else np.asarray(values, np.uint64)
    return pa.array(joined.view(np.int64), pa.int64())


def _set_sizes(n: int):
    """Per row: its key, its text's hash, the number of its n-grams and the id of the set (null if empty)."""

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(n)
        for batch in small_batches(batches):
            found = [(len(s), set_id(s) if len(s) else None) for s in shingler.sets(_texts(batch.column(2)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([c for c, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64())], ["key", "text_hash", "n_shingles", "set_id"])

    return sizes


def _first_ngrams(n: int, percent: int):
    """(n-gram, set, slack) for the part of each set that comes first in the global order.

    That part holds the n-grams with a low hash, or more if these are fewer than
    the first ``size - required + 1``; slack says by how many they are more.
    """
    limit = np.uint64(min(1.0, 2 * (100 - percent) / 100) * (2**64 - 2**11))

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(n), set()
        for batch in small_batches(batches):
            ngrams, ids, slack = [], [], []
            for s in shingler.sets(_texts(batch.column(0))):
                key = set_id(s) if len(s) else None
                if key is None or key in seen:
                    continue
                if len(seen) < 200_000:
                    seen.add(key)  # spares work for copies in one task; those of other tasks do no harm
                needed = len(s) - required_of_one(len(s), percent) + 1
                ngrams.append(s[: max(needed, int(np.searchsorted(s, limit)))])
                ids.append(np.full(len(ngrams[-1]), key, np.int64))
                slack.append(np.full(len(ngrams[-1]), len(ngrams[-1]) - needed, np.int32))
            if ngrams:
                yield pa.RecordBatch.from_arrays([_longs(ngrams), pa.array(np.concatenate(ids)), pa.array(np.concatenate(slack))], ["ngram", "set_id", "slack"])

    return first


def required_of_one(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any set similar to it."""
    return -(-percent * size // 100)


def _shared_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by n-gram and set: link every set to the first one with the same n-gram."""
    ngram = first = None
    known: set[tuple[int, int]] = set()
    for batch in batches:
        n, s = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(n):
            continue
        starts = np.flatnonzero(np.append(True, n[1:] != n[:-1]))
        firsts = s[starts]
        if n[0] == ngram:
            firsts[0] = first
        of = np.repeat(firsts, np.diff(np.append(starts, len(n))))
        ngram, first = n[-1], of[-1]
        linked = s != of
        new = set(zip(s[linked].tolist(), of[linked].tolist())) - known
        known = known | new if len(known) < 100_000 else new
        if new:
            a, b = zip(*new)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _join_blocks(n: int, percent: int):
    """Rows sorted by task group: key columns, the set's id and its text. Gives (a, b) links."""

    def rows(batches: Iterable[pa.RecordBatch]):
        shingler = Shingler(n)
        for batch in small_batches(batches):
            groups = zip(*(batch.column(c).to_pylist() for c in ("candidates", "first", "second")))
            yield from zip(groups, batch.column("set_id").to_pylist(), shingler.sets(_texts(batch.column("text"))))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            sets = {i: s for _, i, s in group if len(s) and set_id(s) == i}
            links += link_sets(list(sets.items()), percent) if sets else []
            if len(links) > 10_000:
                yield as_batch(links)
                links = []
        if links:
            yield as_batch(links)

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*links)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return join


# -- the join --------------------------------------------------------------------


def _prefixes(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(n-gram, set) for the n-grams by which a set can meet a similar one."""
    of_ngram, of_set = Window.partitionBy("ngram"), Window.partitionBy("set_id")
    shared = texts.mapInArrow(_first_ngrams(n, percent), "ngram long, set_id long, slack int").withColumn("sets", F.count("*").over(of_ngram)).where("sets > 1")
    # N-grams of a single set come first and meet nothing: only what is left of the prefix counts.
    ranked = shared.withColumns({"place": F.row_number().over(of_set.orderBy("sets", "ngram")), "shared": F.count("*").over(of_set)})
    return ranked.where("place <= shared - slack").select("ngram", "set_id")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, the number of its n-grams, and the smallest id of its component."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    hashed = rows.select("key", F.xxhash64("text").alias("text_hash"), "text")
    numbers = [T.StructField(name, T.LongType()) for name in ("text_hash", "n_shingles", "set_id")]
    sets = materialize(hashed.mapInArrow(_set_sizes(n), T.StructType([T.StructField("key", rows.schema["key"].dataType), *numbers])), "ngram-sets")

    shared = (
        _prefixes(rows.select("text"), n, percent)
        .repartition("ngram").sortWithinPartitions("ngram", "set_id")
        .mapInArrow(_shared_ngrams, "a long, b long")
    )
    candidates = connected_components(shared).select(F.col("node").alias("set_id"), F.col("root").alias("candidates"))

    # One document of each set, and the blocks of groups that are too large for a task. Null and repeated ids need the text's hash.
    document = F.min(F.struct(F.col("key").isNull(), "key", "text_hash")).alias("document")
    chosen = sets.join(candidates, "set_id").groupBy("candidates", "set_id").agg(document, F.max("n_shingles").alias("n"))
    chosen = materialize(chosen.select("candidates", "set_id", "document.key", "document.text_hash", "n"), "candidates")
    blocks = chosen.groupBy("candidates").agg(F.ceil(F.sum("n") / F.lit(BLOCK_NGRAMS)).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tasks = (
        chosen.join(blocks, "candidates", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "text_hash", "set_id", "candidates", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    if chosen.count() <= SMALL_TABLE_ROWS:
        tasks = F.broadcast(tasks)
    task = ["candidates", "first", "second"]
    links = (
        hashed.withColumnsRenamed({"key": "own", "text_hash": "own_hash"})
        .join(tasks, F.col("own").eqNullSafe(F.col("key")) & (F.col("own_hash") == F.col("text_hash"))).select(*task, "set_id", "text")
        .repartition(*task).sortWithinPartitions(*task)
        .mapInArrow(_join_blocks(n, percent), "a long, b long")
    )
    found = connected_components(links).where("node != root").select(F.col("node").alias("set_id"), "root")
    labelled = sets.join(found, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = labelled.where("root IS NOT NULL").groupBy("root").agg(F.min("key").alias("least"), F.count("*").alias("members")).where("members > 1")
    return labelled.join(least, "root", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("least", "key").alias("component_id"))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component, that with the smallest id, with all its columns; rows without id or n-grams stay."""
    rows, row = with_row_numbers(docs, "documents-to-compare")
    ids = rows.where(F.col(key).isNotNull()).select(F.col(row).alias("row"), F.col(key).alias("id"))
    found = near_copies(rows.select(F.col(row).alias("row"), F.col(text).alias("text")), n, percent, "row")
    members = materialize(found.join(ids, "row").select("row", "component_id", "id"), "components")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first")).select("first.row")
    dropped = materialize(members.select("row").join(first, "row", "left_anti").withColumnRenamed("row", row), "near-copies")
    if dropped.count() <= SMALL_TABLE_ROWS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
