"""Token ids of a corpus in compact files.

Ids are written in ascending order of document id, in the canonical Huffman
code of their counts over the whole corpus.  A token store is a folder with
two Parquet tables: ``codes`` holds the code length of every id, and
``blocks`` one row per block of whole documents, with the packed bits, the
documents' ids and sizes, and the bit offsets at which decoding can start.
Each block is decoded on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclab.llm.groups import running_total
from topiclab.llm.huffman import STRIDE, Code, code_lengths
from topiclab.llm.words import byte_table, text_steps, word_hashes
from topiclab.plans.tables import read_table
from topiclab.session import materialize, scratch_path

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
_CACHED_WORDS = 700_000
_SPACES = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: 1 for ASCII letters, 2 for other ASCII, 3 for what may join with either: apostrophes and other characters.
_KINDS = np.array([3 if b >= 128 or b == 0x27 else 1 if chr(b).isalpha() else 2 for b in range(256)], np.uint8)


class WordTokenizer:
    """Encodes each distinct piece of text once.

    For tokenizers that drop white space, ignore case and never join an ASCII
    letter with ASCII punctuation or a digit, which holds for word-level
    vocabularies.  Texts are cut at exactly these places and pieces are looked
    up by a 64-bit hash.  Texts that spell out a special token are encoded
    whole.
    """

    _open: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = [t.encode() for t in special]
        self.mark, self.mark_id = next(iter(special.items()), ("", -1))
        self.clear()

    @classmethod
    def open(cls, path: str) -> WordTokenizer:
        """One tokenizer and cache per worker process and file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def clear(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin = np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces; their hashes ascend."""
        if self.mark:
            ids = np.concatenate([np.array(self.tokenizer.encode(self.mark.join(pieces[i:i + 1000]) + self.mark, add_special_tokens=False).ids, np.uint32)
                                  for i in range(0, len(pieces), 1000)])
            marks = np.flatnonzero(ids == self.mark_id)
            sizes = np.diff(np.concatenate([[-1], marks])) - 1
            ids = ids[ids != self.mark_id]
        else:
            encoded = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
            sizes, ids = np.array([len(e) for e in encoded]), np.array(sum(encoded, []), np.uint32)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.slots = np.insert(self.slots, at, np.arange(len(self.begin) - 1, len(self.begin) - 1 + len(pieces)))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts in a row, and the number of ids of each."""
        raw = data.tobytes()
        if any(token in raw for token in self.special):
            ids = [self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids for a, b in zip(offsets, offsets[1:])]
            return np.array([i for part in ids for i in part], np.uint32), np.array([len(part) for part in ids])
        folded = _SPACES[data]
        inside = folded != 0
        kinds = np.where(inside, _KINDS[data], 0)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (kinds[1:] == 0) | (kinds[:-1] == 0) | (kinds[1:] + kinds[:-1] == 3)
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1] & inside)
        ends = np.flatnonzero(cut[1:] & inside) + 1
        codes, hashes = pd.factorize(word_hashes(folded, starts, ends))
        where = np.empty(len(hashes), np.int64)
        where[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.known) > _CACHED_WORDS:
            self.clear()
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.append(self.known, np.uint64(0))[np.searchsorted(self.known, hashes)] != hashes
        if new.any():
            at = where[order[new]]
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        slots = np.empty(len(hashes), np.int64)
        slots[order] = self.slots[np.searchsorted(self.known, hashes)]
        slots = slots[codes]
        begin = self.begin[slots]
        sizes = self.begin[slots + 1] - begin
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.arange(total[-1]) + np.repeat(begin - total[:-1], sizes)]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


def _tokens(tokenizer_path: str, end_id: int):
    """Rows (id, n_tokens, tokens); the last row of a partition holds its counts per id."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.open(tokenizer_path)
        names = ["id", "n_tokens", "tokens", "counts"]
        counts = np.zeros(max(tokenizer.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        small = np.uint16 if len(counts) <= 1 << 16 else np.uint32
        for batch in batches:
            id_column = batch.column("id")
            for row, data, offsets in text_steps(batch.column("text")):
                ids, sizes = tokenizer.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                counts += np.bincount(ids, minlength=len(counts))
                ends = np.concatenate([[0], np.cumsum(sizes)]) * np.dtype(small).itemsize
                tokens = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype(small))])
                yield pa.RecordBatch.from_arrays([id_column.slice(row, len(sizes)), pa.array(sizes, pa.int64()), tokens.cast(pa.binary()), pa.nulls(len(sizes), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())], names)
    return scan


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for counts in batch.column("counts"):
            part = np.frombuffer(counts.as_buffer(), np.int64)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def _packed(code):
    """Huffman bits of each document and its checkpoints."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book: Code = Code(code.value)
        small = np.uint16 if len(code.value) <= 1 << 16 else np.uint32
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                sizes = part.column("n_tokens").to_numpy()
                ids = np.frombuffer(b"".join(v.as_buffer() for v in part.column("tokens")), small)
                bits, first, marks = book.encode(ids, sizes)
                stop = np.concatenate([[0], np.cumsum(-(-sizes // STRIDE))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("bucket"), part.column("id"), part.column("n_tokens"),
                     pa.array([bits[a:b] for a, b in zip(first, first[1:])], pa.binary()),
                     pa.array([marks[a:b].astype(np.uint32 if b - a < 1 << 17 else np.int64).tobytes() for a, b in zip(stop, stop[1:])], pa.binary())],
                    ["bucket", "id", "n_tokens", "bits", "marks"])
    return scan


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the documents of a bucket to blocks."""
    names = ["bucket", "block", "n_tokens", "ids", "sizes", "marks", "bits"]

    def block(number: int) -> pa.RecordBatch:
        values = [[bucket], [number], [sum(sizes)], [np.array(ids, np.int64).tobytes()], [np.array(sizes, np.int64).tobytes()], [b"".join(marks)], [b"".join(bits)]]
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)
    bucket, number, held, at = None, 0, 0, 0
    ids, sizes, marks, bits = [], [], [], []
    for batch in batches:
        for b, i, n, m, x in zip(*(batch.column(c).to_pylist() for c in ("bucket", "id", "n_tokens", "marks", "bits"))):
            if ids and (b != bucket or held + n > BLOCK_IDS):
                yield block(number)
                number = number + 1 if b == bucket else 0
                held = at = 0
                ids, sizes, marks, bits = [], [], [], []
            bucket = b
            ids.append(i)
            sizes.append(n)
            lanes = -(-n // STRIDE)
            marks.append((np.frombuffer(m, np.uint32 if lanes < 1 << 17 else np.int64).astype(np.int64) + at * 8).tobytes())
            bits.append(x)
            held += n
            at += len(x)
    if ids:
        yield block(number)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text and write a token store to the new folder ``path``.

    Each document's ids are followed by ``end_id``; a null or empty text has
    only that.  Documents stand in ascending order of their whole-number ids,
    rows without id are left out, and repeated rows are written as often as
    they occur.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    tokens = materialize(texts.mapInArrow(_tokens(tokenizer_path, end_id), "id long, n_tokens long, tokens binary, counts binary"), "tokens", "zstd")
    sums = tokens.where("counts is not null").select("counts").mapInArrow(_sum_counts, "counts binary")
    counts = sums.coalesce(1).mapInArrow(_sum_counts, "counts binary").first()
    lengths = code_lengths(np.frombuffer(counts.counts, np.int64)) if counts else np.zeros(0, np.uint8)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int64)}), "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")

    rows = tokens.where("counts is null").drop("counts")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.25 / parts))) if parts > 1 else []
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("id"))) if cuts else F.lit(0)
    packed = rows.withColumn("bucket", bucket).mapInArrow(_packed(spark.sparkContext.broadcast(lengths)), "bucket int, id long, n_tokens long, bits binary, marks binary")
    (packed.repartition("bucket").sortWithinPartitions("bucket", "id")
     .mapInArrow(_blocks, "bucket int, block long, n_tokens long, ids binary, sizes binary, marks binary, bits binary").write.parquet(f"{path}/blocks", compression="none"))


def _documents(code, digest: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Code(code.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids, sizes, marks = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("ids", "sizes", "marks"))
                lanes = -(-sizes // STRIDE)
                follow = np.full(lanes.sum(), STRIDE)
                follow[np.cumsum(lanes) - 1] = sizes - (lanes - 1) * STRIDE
                tokens = book.decode(row["bits"].as_py(), marks, follow).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(sizes)])
                parts = [tokens[a:b] for a, b in zip(ends, ends[1:])]
                last = pa.array([zlib.crc32(part) for part in parts], pa.int64()) if digest else pa.array([part.astype(np.int32) for part in parts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ends[:-1] + row["start"].as_py()), pa.array(sizes), last], ["id", "start", "n_tokens", "value"])
    return scan


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Documents of a token store: (id, start, n_tokens, tokens).

    ``start`` counts the ids of all documents before.  With ``digest``,
    ``ids_crc32`` takes the place of ``tokens``: the unsigned CRC-32 of the ids
    as little-endian 32-bit integers.
    """
    lengths = np.zeros(0, np.uint8)
    rows = spark.read.parquet(f"{path}/codes").toPandas()  # one row per id of the vocabulary
    if len(rows):
        lengths = rows.sort_values("id").bits.to_numpy().astype(np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    starts = running_total(blocks.select("bucket", "block", "n_tokens").withColumn("all", F.lit(0)), ["all"], "bucket", ["block"], "n_tokens", "start")
    placed = blocks.join(starts.select("bucket", "block", "start"), ["bucket", "block"]).select("start", "ids", "sizes", "marks", "bits")
    kind, name = ("long", "ids_crc32") if digest else ("array<int>", "tokens")
    return placed.mapInArrow(_documents(spark.sparkContext.broadcast(lengths), digest), f"id long, start long, n_tokens long, value {kind}").withColumnRenamed("value", name)


def document_tokens(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and read them back: place, size and checksum of each."""
    path = scratch_path(spark, "token-store")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "word_bpe_49k.json"), 2)
    return read_tokens(spark, path, digest=True).withColumnRenamed("id", "doc_id")
