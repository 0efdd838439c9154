"""Token ids of documents in compressed binary files that give quick access to each document.

A file holds documents in ascending order of their ids. The ids of each document
are a zstandard frame of its own. Short documents compress badly alone, so all
frames share one dictionary, trained on the ids of a sample of documents. After
the frames comes an index: an Arrow stream with each document's id, place,
length and number of tokens; then FOOTER: the number of documents and tokens, the
place of the index, the bytes of a token id, the SHA-256 hash of the dictionary
and MAGIC. A line feed follows each frame and the footer, as Spark's text writer,
which commits the files whole or not at all on any file system, ends each of its
rows with one.

The folder holds the files in `files` (their names sort like their documents),
the dictionary in `dictionary`, and in `manifest`, a Parquet table, each file's
name, documents, tokens and the number of tokens before it.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tifo.llm.blocks import SPACE, Block, Pieces, blocks
from tifo.llm.packing import WordTokens
from tifo.session import ensure_checkpoint_dir, shared_dir
from tifo.sources.tables import read_table

MAGIC = b"TOKENS01"
FOOTER = "<QQQB32s8s"
#: Compressed bytes that a file should hold. Readers hold some whole files at once, in the JVM and in Python.
FILE_BYTES = 1 << 22
#: Documents that go from Python to the JVM together.
SENT_DOCUMENTS = 500
#: The dictionary is trained on about so many documents, on so many bytes of each at most.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 2000, 1 << 14
DICTIONARY_BYTES = 1 << 16
#: Bytes of text that are encoded together; new words are sorted into all known ones each time.
ENCODED_BYTES = 1 << 19
#: Token ids that a worker remembers for the words it has seen.
REMEMBERED_IDS = 1 << 25


class _SpacedWords(Block):
    """A block cut before white space that follows ASCII or a letter of U+00C0 to U+00FF.

    Byte-level vocabularies join white space to the word after it, and no token
    spans such a cut, so the pieces can be encoded one by one.
    """

    @cached_property
    def words(self) -> Pieces:
        space = SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        plain = ~space & (self.data < 0x80)
        plain[1:] |= self.data[:-1] == 0xC3
        cut[1:-1] = space[1:] & plain[:-1]
        cut[self.first] = True
        at = np.flatnonzero(cut)
        return Pieces(self, at[:-1], at[1:], np.searchsorted(at, self.first))


@lru_cache(maxsize=2)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _encoded(texts: pa.Array, tokenizer: str) -> Iterator[np.ndarray]:
    """The token ids of each text and an end mark."""
    encoder = _tokens(tokenizer)
    for _, block in blocks(texts, ENCODED_BYTES):
        if len(encoder.ids) > REMEMBERED_IDS:
            encoder.forget()
        ids, first = encoder.encode(_SpacedWords(block.data, block.first))
        for low, high in zip(first[:-1], first[1:], strict=True):
            yield ids[low:high]


def _width(tokenizer: str) -> int:
    """Bytes that hold any id of the vocabulary."""
    return 2 if _tokens(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4


def train_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the token ids of about SAMPLE_DOCUMENTS documents; few or very short ones are the dictionary themselves."""
    width = _width(tokenizer)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x[: SAMPLE_BYTES // width].astype(f"<u{width}").tobytes() for x in _encoded(batch.column("text"), tokenizer)]
            yield pa.record_batch({"ids": pa.array(ids, pa.binary())})

    share = min(1.0, SAMPLE_DOCUMENTS / max(documents.count(), 1))
    samples = sorted(bytes(r.ids) for r in documents.select("text").sample(share, 17).mapInArrow(sample, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, file_bytes: int = FILE_BYTES) -> None:
    """Writes the token ids of documents (doc_id, text), each followed by the id 0, into a new folder.

    Null and empty texts are an end mark alone. Documents without an id come
    first; those of equal id keep the order in which they are read. An empty
    table gives a file without documents.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    dictionary, width = train_dictionary(documents, tokenizer), _width(tokenizer)
    spark.createDataFrame([(bytearray(dictionary),)], "value binary").coalesce(1).select(F.col("value").cast("string")).write.text(os.path.join(folder, "dictionary"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for low in range(0, batch.num_rows, SENT_DOCUMENTS):
                part = batch.slice(low, SENT_DOCUMENTS)
                sizes, frames = [], []
                for ids in _encoded(part.column("text"), tokenizer):
                    sizes.append(len(ids))
                    frames.append(packer.compress(ids.astype(f"<u{width}").tobytes()))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()), "frame": pa.array(frames, pa.binary())})

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, sizes = [], [], []
        for batch in batches:
            ids.append(batch.column("doc_id"))
            sizes.append(batch.column("n_tokens"))
            lengths += [len(x.as_buffer()) for x in batch.column("frame")]
            yield pa.record_batch({"value": batch.column("frame")})
        ends = np.cumsum(np.array([0, *lengths], np.int64) + 1) - 1
        index = pa.table({"doc_id": pa.chunked_array(ids, pa.int64()), "offset": ends[:-1], "length": pa.array(lengths, pa.int64()), "n_tokens": pa.chunked_array(sizes, pa.int64())})
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, index.schema) as stream:
            stream.write_table(index)
        footer = struct.pack(FOOTER, len(index), sum(x.to_numpy().sum() for x in sizes), int(ends[-1]), width, hashlib.sha256(dictionary).digest(), MAGIC)
        yield pa.record_batch({"value": pa.array([out.getvalue().to_pybytes() + footer], pa.binary())})

    # Kept, so that the order below looks at small rows and no text is encoded twice.
    frames = documents.mapInArrow(compress, "doc_id long, n_tokens long, frame binary").checkpoint()
    total = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    files = max(total // file_bytes + 1, min(spark.sparkContext.defaultParallelism, total >> 20))
    # Equal ids can share neither a file nor a task if there are too many of them: rows in order of reading part them.
    placed = frames.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(max(files, 1), "doc_id", "row").sortWithinPartitions("doc_id", "row")
    path = os.path.join(folder, "files")
    placed.drop("row").mapInArrow(lay_out, "value binary").select(F.col("value").cast("string")).write.text(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack(FOOTER, x.as_buffer()) for x in batch.column("footer")]
            yield pa.record_batch({"file": batch.column("file"), "n_documents": pa.array([x[0] for x in found], pa.int64()), "n_tokens": pa.array([x[1] for x in found], pa.int64())})

    # One short row per file.
    size = struct.calcsize(FOOTER)
    footers = _files(spark, folder).select("file", F.expr(f"substring(content, octet_length(content) - {size}, {size})").alias("footer"))
    counted = footers.mapInArrow(count, "file string, n_documents long, n_tokens long").checkpoint()
    before = F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    counted.withColumn("first_token", F.coalesce(before, F.lit(0))).coalesce(1).write.parquet(os.path.join(folder, "manifest"))


class TokenFile:
    """A token file's content (bytes, or a memory map of the file)."""

    def __init__(self, content: bytes | memoryview | pa.Buffer) -> None:
        self.data = memoryview(content)
        end, size = len(self.data) - 1, struct.calcsize(FOOTER)
        self.n_documents, self.n_tokens, place, self.width, self.dictionary_hash, magic = struct.unpack(FOOTER, self.data[end - size : end])
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.index = pa.ipc.open_stream(self.data[place : end - size]).read_all()

    def unpacker(self, dictionary: bytes) -> zstandard.ZstdDecompressor:
        if hashlib.sha256(dictionary).digest() != self.dictionary_hash:
            raise ValueError("the file was written with another dictionary")
        return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, row: int, unpacker: zstandard.ZstdDecompressor) -> np.ndarray:
        """The token ids of the document in a row of the index; only its own bytes are read."""
        at, length = self.index["offset"][row].as_py(), self.index["length"][row].as_py()
        return np.frombuffer(unpacker.decompress(self.data[at : at + length]), f"<u{self.width}").astype("<u4")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(os.path.join(folder, "files"))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: doc_id, start (tokens of all documents before it), n_tokens and ids (binary, 4 bytes each, little-endian)."""
    dictionary = bytes(spark.read.format("binaryFile").load(os.path.join(folder, "dictionary")).select("content").first()[0])[:-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first, content in zip(*(batch.column(c) for c in ("file", "first_token", "content")), strict=True):
                file = TokenFile(content.as_buffer())
                unpacker, index = file.unpacker(dictionary), file.index
                sizes = index["n_tokens"].to_numpy()
                starts = first.as_py() + np.cumsum(sizes) - sizes
                for low in range(0, len(index), SENT_DOCUMENTS):
                    part = index.slice(low, SENT_DOCUMENTS)
                    ids = [file.ids(k, unpacker).tobytes() for k in range(low, low + len(part))]
                    columns = [part["doc_id"].combine_chunks(), pa.array(starts[low : low + SENT_DOCUMENTS]), pa.array(sizes[low : low + SENT_DOCUMENTS]), pa.array(ids, pa.binary())]
                    yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(os.path.join(folder, "manifest")).select("file", "first_token")
    # The manifest has a row of under 100 bytes per file, so its size is that of the files over a million.
    placed = _files(spark, folder).join(F.broadcast(manifest), "file")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files beside the checkpoints, with the byte-level vocabulary in TOKENIZER_DIR, and reads them back.

    Columns: doc_id, start, n_tokens and the CRC-32 checksum of the ids.
    """
    folder = shared_dir(spark, "tokens", uuid.uuid4().hex)
    write_token_files(read_table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
