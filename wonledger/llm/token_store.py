"""Token ids of a corpus as compressed files, in document order.

Documents are range-sorted by id, so file ``part`` numbers follow the order of
ids. Each task tokenizes its documents and writes chunks of whole documents;
the ids of a chunk are coded in blocks that can each be decoded alone and carry
a checksum (see ``id_coder``). The files are a Parquet table written by Spark:
a lost task is simply run again.

Columns: part, chunk, doc_ids and lengths (ids per document, with the end id),
alphabet and frequencies (the distinct ids of the chunk and how frequent they
are), blocks (n_ids, crc32, data).
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.id_coder import Alphabet, Block, decode, encode
from wonledger.llm.session import new_folder
from wonledger.llm.words import groups, joined, split_words
from wonledger.sources.tables import read_table

#: The id that ends every document.
END_ID = 2
#: Ids per chunk (more if one document has more), and characters per file.
CHUNK_IDS, FILE_CHARS = 2_000_000, 8_000_000
#: Distinct words in each of the two parts of a worker's cache.
MAX_KNOWN_WORDS = 600_000
#: Words given to the tokenizer in one call, and characters handled together.
WORDS_AT_ONCE, GROUP_CHARS = 1_000, 1_000_000

SCHEMA = ("part int, chunk int, doc_ids array<long>, lengths array<long>, alphabet binary, frequencies binary, "
          "blocks array<struct<n_ids:int,crc32:long,data:binary>>")


class KnownWords:
    """Token ids of words by word hash, in flat arrays: some 25 bytes a word.

    Words used since the last turn of the cache form its recent part. When that
    is full it replaces the older part, so frequent words are never lost.
    """

    def __init__(self):
        self.parts = [self._part(*(np.empty(0, t) for t in ("u8", "i8", "<u4")))] * 2

    @staticmethod
    def _part(codes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted codes, where the ids of each begin, and all ids."""
        order = np.argsort(codes)
        begin = np.cumsum(sizes) - sizes
        return codes[order], np.append(0, np.cumsum(sizes[order])), _slices(ids, begin[order], sizes[order])

    def look_up(self, codes: np.ndarray, tokenize: Callable) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of the distinct ``codes`` has, and all ids in a
        row; ``tokenize`` gives both for the places of unknown words."""
        sizes, begins = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        unknown, flat, used = np.arange(len(codes)), [], 0
        for age, (known, starts, ids) in enumerate(self.parts):
            at = np.searchsorted(known, codes[unknown])
            hit = at < len(known)
            hit[hit] = known[at[hit]] == codes[unknown[hit]]
            sizes[unknown[hit]] = starts[at[hit] + 1] - starts[at[hit]]
            begins[unknown[hit]] = starts[at[hit]] + used
            flat.append(ids)
            used += len(ids)
            unknown = unknown[~hit]
            if not age:
                older = unknown
        sizes[unknown], new = tokenize(unknown)
        begins[unknown] = np.cumsum(sizes[unknown]) - sizes[unknown] + used
        out = _slices(np.concatenate([*flat, new]), begins, sizes)
        if len(older):
            recent, starts, ids = self.parts[0]
            more = _slices(out, (np.cumsum(sizes) - sizes)[older], sizes[older])
            recent = self._part(np.append(recent, codes[older]), np.append(np.diff(starts), sizes[older]), np.append(ids, more))
            empty = self._part(*(np.empty(0, t) for t in ("u8", "i8", "<u4")))
            self.parts = [empty, recent] if len(recent[0]) > MAX_KNOWN_WORDS else [recent, self.parts[1]]
        return sizes, out


def _slices(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[begin:begin + size]`` of every slice, one after the other."""
    return values[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]


class WordTokenizer:
    """Token ids of texts for tokenizers that treat words on their own.

    The tokenizer's split pattern never joins text across white space, so every
    distinct word is tokenized once and its ids are looked up afterwards.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = KnownWords()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has. Null counts as empty."""
        words = split_words(texts)
        inverse, distinct = pd.factorize(words.code)
        data, _ = joined(texts)
        first = np.zeros(len(distinct), np.int64)
        first[inverse[::-1]] = np.arange(len(inverse))[::-1]

        def tokenize(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes, ids = array("q"), array("I")
            for k in range(0, len(places), WORDS_AT_ONCE):
                strings = [data[words.start[w]:words.end[w]].tobytes().decode() for w in first[places[k:k + WORDS_AT_ONCE]]]
                for encoding in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False):
                    sizes.append(len(encoding))
                    ids.extend(encoding.ids)
            return np.array(sizes, np.int64), np.array(ids, "<u4")

        sizes, ids = self.known.look_up(distinct, tokenize)
        n = sizes[inverse]
        return _slices(ids, (np.cumsum(sizes) - sizes)[inverse], n), np.bincount(
            words.doc, weights=n, minlength=len(texts)).astype(np.int64)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def _with_end_ids(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.insert(ids, np.cumsum(lengths), END_ID).astype("<u4")


def _coded(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, chunk = TaskContext.get().partitionId(), 0
        docs: list = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def row() -> pd.DataFrame:
            alphabet, blocks = encode(np.concatenate(ids))
            return pd.DataFrame([{
                "part": part, "chunk": chunk, "doc_ids": docs, "lengths": np.concatenate(lengths),
                "alphabet": alphabet.ids.tobytes(), "frequencies": alphabet.frequencies.tobytes(),
                "blocks": [b._asdict() for b in blocks]}])

        for batch in batches:
            texts, names = batch["text"].tolist(), batch["doc_id"].tolist()
            for group in groups(texts, GROUP_CHARS):
                found, n = _tokenizer(path).encode(texts[group])
                ids.append(_with_end_ids(found, n))
                lengths.append(n + 1)
                docs += [None if pd.isna(d) else int(d) for d in names[group]]
                if sum(map(len, ids)) >= CHUNK_IDS:
                    yield row()
                    docs, lengths, ids, chunk = [], [], [], chunk + 1
        if docs:
            yield row()
    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to a new ``folder`` in
    ascending doc_id order, null ids first. Null texts have no ids but the end
    id; rows that repeat an id are written once each."""
    ship_package_with_udfs()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(math.ceil((chars + 1) / FILE_CHARS), "doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
    ordered.mapInPandas(_coded(tokenizer_path), SCHEMA).write.option("compression", "none").parquet(folder)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            blocks = [Block(b["n_ids"], b["crc32"], b["data"]) for b in row.blocks]
            alphabet = Alphabet(np.frombuffer(row.alphabet, "<u4"), np.frombuffer(row.frequencies, "<u4"))
            ids = decode(alphabet, blocks)
            ends = np.cumsum(row.lengths)
            yield pd.DataFrame({
                "part": row.part, "chunk": row.chunk, "doc_id": pd.Series(list(row.doc_ids), dtype="Int64"),
                "before": ends - row.lengths, "n_tokens": row.lengths,
                "ids": [ids[b - n:b].tobytes() for b, n in zip(ends, row.lengths)]})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(part, chunk, doc_id, before, n_tokens, ids) per document: its ids as
    little-endian 32-bit integers, and how many ids its chunk has before it."""
    ship_package_with_udfs()
    return spark.read.schema(SCHEMA).parquet(folder).mapInPandas(
        _documents, "part int, chunk int, doc_id long, before long, n_tokens long, ids binary")


def with_starts(docs: DataFrame, folder: str) -> DataFrame:
    """Rows of ``read_token_files`` with ``start``: the ids of all documents
    before. Only the sizes of files and chunks are summed up for it."""
    def earlier(order: Window) -> Column:
        return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    chunks = docs.sparkSession.read.schema(SCHEMA).parquet(folder).select(
        "part", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    files = chunks.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", earlier(Window.orderBy("part")).alias("file_start"))
    starts = chunks.select("part", "chunk", earlier(Window.partitionBy("part").orderBy("chunk")).alias("chunk_start"))
    return docs.join(starts.join(files, "part"), ["part", "chunk"]).withColumn(
        "start", F.col("file_start") + F.col("chunk_start") + F.col("before"))


def tokenized(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files under the shared folder and summarise what
    the files hold: doc_id, start, n_tokens and the CRC-32 of the ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, folder)
    read = read_token_files(docs.sparkSession, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(read, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenized(read_table(spark, folder, "documents"))
