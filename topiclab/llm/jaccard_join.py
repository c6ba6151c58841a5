"""Documents whose sets of word n-grams are alike, by a prefix-filtered join.

Two texts are linked when the Jaccard similarity of their sets of distinct
word n-grams reaches a threshold.  If the n-grams of every text are put into
one fixed order, two linked texts share one of their first few n-grams (the
prefix).  With rare n-grams first, most prefixes meet no other text, and a
passage that thousands of texts share stays out of them.

1. One scan counts n-grams in a fixed number of hash buckets, which gives the
   order, and takes a signature and a short profile of each text's set.  Texts
   with equal sets are one node from here on.
2. A second scan emits the prefixes.  Rows of one n-gram meet in a task, or in
   several if very many texts have it.  Rows that meet no text of a similar
   length go no further.
3. The others get the profiles of their sets and meet again.  Length, position
   and suffix filters leave the pairs that may be linked.  A large group passes
   on only a spanning forest of them, never all pairs.
4. The candidates' families get their full sets once; other texts stay where
   they are.  Each family is searched breadth first: texts already reached are
   not compared again, so a group of thousands of near copies takes few
   comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclab.llm.components import connected_components
from topiclab.llm.groups import runs, sorted_runs, split_large, whole_runs
from topiclab.llm.words import mix, shingle_sets, slices
from topiclab.plans.tables import read_table
from topiclab.session import materialize

#: Hash buckets in which n-grams are counted; the order of n-grams needs no exact counts.
BUCKETS = 1 << 20
#: Counts travel in so many rows of 2 KB, as a task that adds them up holds thousands of rows at a time.
_SLABS = 1 << 12
#: The suffix filter deals a set to parts of at most about this many n-grams, by hash.
#: In parts of 30 or more, two long texts with nothing in common look alike to nine
#: tenths, and all long texts would become one family of candidates.
_PART_GRAMS = 12
#: Groups of up to so many texts are compared together with others, larger ones alone.
_SMALL_RUN = 16
#: Sizes of parts that are compared at a time.
_CELLS = 4_000_000
#: Texts whose prefixes leave a task in one batch, about 100 rows each.
_PREFIX_TEXTS = 200
#: Texts of one n-gram in a slice; a task compares at most two slices.
PREFIX_ROWS = 50_000
#: Binary logarithm of the most bits in which the ids of candidates are marked, about 20 MB in a task.
_MARK_BITS = 25
#: N-grams of one family that a task holds, about 8 bytes each and some working space.
FAMILY_GRAMS = 2_000_000


def _signature(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _parts(grams: np.ndarray) -> bytes:
    """Sizes of the parts of a set modulo 16, two in a byte; the number of parts is a power of two from 8 on."""
    bits = max(3, (len(grams) // _PART_GRAMS).bit_length())
    sizes = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8) & 15
    return (sizes[::2] << 4 | sizes[1::2]).tobytes()


def _profiles(n: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sizes, signatures, parts = [], [], []
            for grams in shingle_sets(batch.column("text"), n):
                sizes.append(len(grams))
                signatures.append(_signature(grams) if len(grams) else None)
                parts.append(_parts(grams) if len(grams) else None)
                if len(grams):
                    np.add.at(counts, (grams & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
            rows = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), pa.array(parts, pa.binary()), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())],
                ["id", "n_shingles", "node", "parts", "slab", "counts"])
            id_type = batch.column("id").type
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(_SLABS, id_type), pa.nulls(_SLABS, pa.int64()), pa.nulls(_SLABS, pa.int64()), pa.nulls(_SLABS, pa.binary()), pa.array(range(_SLABS), pa.int32()),
                 pa.array([part.tobytes() for part in np.split(counts, _SLABS)], pa.binary())],
                ["id", "n_shingles", "node", "parts", "slab", "counts"])
    return scan


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slab, counts in zip(batch.column("slab").to_pylist(), batch.column("counts")):
            sums[slab] = sums.get(slab, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slab", "counts"])


def _dealt(rows: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Add ``cell``: rows of an n-gram in many texts go to cells that together hold every pair of them.

    An n-gram's upper bits count the texts that may have it.  Its texts are
    cut into slices of about ``limit`` by their signature, and the cell (a, b)
    gets the slices a and b.
    """
    slices_of = -(-(rows.column("gram").to_numpy().view(np.uint64) >> np.uint64(40)).astype(np.int64) // limit)
    own = (rows.column("node").to_numpy().view(np.uint64) % np.maximum(slices_of, 1).astype(np.uint64)).astype(np.int64)
    for other in range(max(slices_of.max(), 1)):
        at = np.flatnonzero(slices_of > other) if other else np.arange(len(own))
        cell = np.minimum(own[at], other) * slices_of[at] + np.maximum(own[at], other)
        part = rows.take(pa.array(at)) if other else rows
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell)], [*rows.schema.names, "cell"])


def _prefixes(n: int, percent: int, ranks, limit: int, with_parts: bool = True):
    """Rows (gram, node, size and position, part sizes if wanted, cell) of each text's prefix."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value
        for batch in batches:
            seen: set[int] = set()
            for part in slices(batch, _PREFIX_TEXTS):
                prefixes, nodes, sizes, parts = [], [], [], []
                for grams in shingle_sets(part.column("text"), n):
                    size = len(grams)
                    if not size or (node := _signature(grams)) in seen:
                        continue
                    seen.add(node)
                    order = np.sort(rank[grams & np.uint64(BUCKETS - 1)] | (grams >> np.uint64(24)))
                    prefixes.append(order[:size + (-percent * size) // 100 + 1])
                    nodes.append(node)
                    sizes.append(size)
                    if with_parts:
                        parts.append(_parts(grams))
                if not nodes:
                    continue
                lengths = np.array([len(p) for p in prefixes])
                position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                rows = {"gram": pa.array(np.concatenate(prefixes).view(np.int64)), "node": pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                        "place": pa.array((np.repeat(np.array(sizes, np.int64), lengths) << 32) | position)}
                if with_parts:
                    rows["parts"] = pa.array(parts, pa.binary()).take(pa.array(np.repeat(np.arange(len(nodes)), lengths)))
                yield from _dealt(pa.RecordBatch.from_pydict(rows), limit)
    return scan


def _met(percent: int, keys: list[str]):
    """The rows that share their keys with another set of a similar size, each once."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cols, bounds in whole_runs(batches, keys):
            run, node, size = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), cols["node"], cols["place"] >> 32
            order = np.lexsort((node, size, run))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (run[order[1:]] != run[order[:-1]]) | (node[order[1:]] != node[order[:-1]])
            order = order[fresh]
            # If any set of the run is similar in size, the next smaller or larger one is.
            near = (run[order[1:]] == run[order[:-1]]) & (size[order[:-1]] * 100 >= percent * size[order[1:]])
            rows = order[np.append(near, False) | np.insert(near, 0, False)] if len(order) > 1 else order[:0]
            yield pa.RecordBatch.from_arrays([pa.array(values[rows]) for values in cols.values()], list(cols))
    return scan


class _Filter:
    """Tells which pairs of sets may be linked, from their sizes, the positions of a shared n-gram and the sizes of their parts."""

    def __init__(self, percent: int, place: np.ndarray, parts: np.ndarray):
        self.percent, self.parts = percent, parts
        self.size, self.position = place >> 32, place & 0xFFFFFFFF
        self.count = np.fromiter(map(len, parts), np.int64, len(parts)) * 2

    def passed(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Places of the pairs of sets x[i] and y[i] that may be linked."""
        at = np.flatnonzero(np.minimum(self.size[x], self.size[y]) * 100 >= self.percent * np.maximum(self.size[x], self.size[y]))
        x, y = x[at], y[at]
        total = self.size[x] + self.size[y]
        need = -(-self.percent * total // (100 + self.percent))
        fits = np.minimum(self.position[x], self.position[y]) + np.minimum(self.size[x] - self.position[x], self.size[y] - self.position[y]) >= need
        at, x, y, most = at[fits], x[fits], y[fits], (total - 2 * need)[fits]
        return at[self._apart(x, y) <= most]

    def _sizes(self, rows: np.ndarray, count: int, parts: int) -> np.ndarray:
        packed = np.frombuffer(b"".join(self.parts[rows]), np.uint8)
        return np.stack([packed >> 4, packed & 15], axis=1).reshape(len(rows), parts, count // parts).sum(2, dtype=np.uint8)

    def _apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many n-grams at least are in one of two sets only: the differences of their parts, as far as sizes modulo 16 show them."""
        apart = np.zeros(len(x), np.int64)
        kinds = self.count[x] << 32 | self.count[y]
        for kind in np.unique(kinds):
            at, counts = np.flatnonzero(kinds == kind), (int(kind) >> 32, int(kind) & 0xFFFFFFFF)
            for some in np.array_split(at, len(at) * max(counts) // _CELLS + 1):
                own, their = (self._sizes(rows[some], count, min(counts)) for rows, count in zip((x, y), counts))
                apart[some] = np.minimum((own - their) & 15, (their - own) & 15).sum(1, dtype=np.int64)
        return apart


def _forest(nodes: np.ndarray, place: np.ndarray, parts: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """A spanning forest of the pairs of a large run that the filters leave."""
    nodes, first = np.unique(nodes, return_index=True)
    sets = _Filter(percent, place[first], parts[first])
    left = np.arange(len(nodes))
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            at = sets.passed(np.full(len(left), x), left)
            if len(at):
                yield np.stack([np.full(len(at), nodes[x]), nodes[left[at]]])
                todo.extend(left[at])
                left = np.delete(left, at)


def _candidates(percent: int, keys: list[str]):
    """Pairs that the filters leave, per group of equal keys: all of a small group, a spanning forest of a large one.

    Small groups, which are most of them, are compared together, a batch at a time.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[np.ndarray] = []
        for cols, bounds in whole_runs(batches, keys):
            lengths = np.diff(bounds)
            for i in np.flatnonzero(lengths > _SMALL_RUN):
                links.extend(_forest(*(cols[name][bounds[i]:bounds[i + 1]] for name in ("node", "place", "parts")), percent))
            lengths = np.where(lengths > _SMALL_RUN, 0, lengths)
            rows = np.flatnonzero(np.repeat(lengths > 1, np.diff(bounds)))
            if len(rows):
                nodes, sets = cols["node"][rows], _Filter(percent, cols["place"][rows], cols["parts"][rows])
                run = np.repeat(np.arange(len(lengths)), np.diff(bounds))[rows]
                for step in range(1, lengths.max()):
                    a = np.flatnonzero((run[step:] == run[:-step]) & (nodes[step:] != nodes[:-step]))
                    a = a[sets.passed(a, a + step)]
                    links.append(np.stack([nodes[a], nodes[a + step]]))
            if sum(pairs.shape[1] for pairs in links) > 100_000:
                yield _edges(links)
                links = []
        yield _edges(links)
    return scan


def _edges(links: list[np.ndarray]) -> pa.RecordBatch:
    """The distinct pairs of some arrays of two rows."""
    pairs = np.sort(np.concatenate([np.empty((2, 0), np.int64), *links], axis=1), axis=0)
    pairs = pairs[:, np.lexsort(pairs)]
    fresh = np.ones(pairs.shape[1], bool)
    fresh[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(0)
    return pa.RecordBatch.from_arrays([pa.array(column[fresh]) for column in pairs], ["a", "b"])


def _family_sets(n: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            nodes = batch.column("node").to_pylist()
            keep, sets = [], []
            for i, grams in enumerate(shingle_sets(batch.column("text"), n)):
                if len(grams) and _signature(grams) == nodes[i]:
                    keep.append(i)
                    sets.append(grams.tobytes())
            rows = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("family"), rows.column("cell"), rows.column("node"), pa.array(sets, pa.binary())], ["family", "cell", "node", "grams"])
    return scan


def alike(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs of sets whose similarity reaches ``percent`` / 100."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    owner = owner[np.argsort(gram, kind="stable")]
    count = np.bincount(gram)
    start = np.cumsum(count) - count
    begin = np.cumsum(size) - size
    left = np.arange(len(sets))
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()
            own = gram[begin[x]:begin[x] + size[x]]
            lengths = count[own]
            at = np.arange(lengths.sum()) + np.repeat(start[own] - (np.cumsum(lengths) - lengths), lengths)
            common = np.bincount(owner[at], minlength=len(sets))[left]
            fits = common * (100 + percent) >= percent * (size[x] + size[left])
            yield from ((int(x), int(y)) for y in left[fits])
            todo.extend(left[fits])
            left = left[~fits]


def _verified(percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["family", "cell"], 2):
            nodes, first = np.unique(run["node"], return_index=True)
            sets = [np.frombuffer(run["grams"][i], np.uint64) for i in first]
            yield _edges([nodes[np.array(list(alike(sets, percent)), np.int64).reshape(-1, 2).T]])
    return scan


def with_possible(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``possible``: true where a row's ``id`` is in ``ids``, and for a small share of the others.

    Every task gets a table of bits in which the hashes of ``ids`` are marked,
    so most rows need not be sent anywhere to find out.  The table's size is
    bounded; with very many ids, more of the others pass.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << min(max((8 * ids.count()).bit_length(), 6), _MARK_BITS)))
    marks = (ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("marks")))
    found = rows.withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(F.broadcast(marks), "word", "left")
    return found.withColumn("possible", F.expr("coalesce(shiftrightunsigned(marks, cast(bit & 63 as int)) & 1 = 1, false)")).select(*rows.columns, "possible")


def _possible(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` (id, text) whose id is in ``ids``, and a small share of the others."""
    return with_possible(texts, ids).where("possible").select("id", "text")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of a Jaccard
    similarity of at least ``percent`` / 100 between sets of distinct word
    ``n``-grams.  Texts that are null or have no word have 0 shingles and are
    their own component; repeated rows and equal texts share one.  A row
    without id takes part only as a copy of other rows.  Other columns of
    ``docs`` are ignored, whatever their names.

    N-grams and sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profiles = materialize(texts.mapInArrow(_profiles(n), f"id {id_type}, n_shingles long, node long, parts binary, slab int, counts binary"), "shingle-profiles")
    counts = np.zeros((_SLABS, BUCKETS // _SLABS), np.int64)
    for row in profiles.where("slab is not null").select("slab", "counts").repartition("slab").mapInArrow(_add_counts, "slab int, counts binary").collect():
        counts[row.slab] = np.frombuffer(row.counts, np.int64)
    bits = np.minimum(counts.reshape(-1), (1 << 24) - 1).astype(np.uint64) << np.uint64(40)
    ranks = spark.sparkContext.broadcast(bits)
    parts = profiles.where("node is not null").select("node", "parts").dropDuplicates(["node"])
    profiles = profiles.where("slab is null").select("id", "n_shingles", "node")

    keys = ["gram", "cell"]
    prefixes = texts.select("text").mapInArrow(_prefixes(n, percent, ranks, PREFIX_ROWS, with_parts=False), "gram long, node long, place long, cell long")
    # Part sizes would be most of what is shuffled; few rows need them, and get them back by node.
    met = sorted_runs(prefixes, keys).mapInArrow(_met(percent, keys), "gram long, node long, place long, cell long").join(parts, "node")
    families = connected_components(sorted_runs(met, keys).mapInArrow(_candidates(percent, keys), "a long, b long"))
    nodes = profiles.where("id is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    members = materialize(nodes.join(families.withColumnRenamed("component", "family"), "node"), "shingle-families")
    cells = split_large(members, ["family"], "node", "n_shingles", FAMILY_GRAMS)
    sets = _possible(texts, members.select("id")).join(cells, "id").select("family", "cell", "node", "text").mapInArrow(_family_sets(n), "family long, cell long, node long, grams binary")
    links = sorted_runs(sets, ["family", "cell"]).mapInArrow(_verified(percent), "a long, b long")
    classes = profiles.join(connected_components(links), "node", "left").withColumn("class", F.coalesce("component", "node"))
    classes = materialize(classes.select("id", "n_shingles", "class"), "shingle-classes")
    first = classes.where("class is not null").groupBy("class").agg(F.min("id").alias("component_id"))
    return classes.join(first, "class", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_similarity_classes(spark, data_dir: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree to nine tenths."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=3, percent=90)
