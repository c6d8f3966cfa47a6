"""Token ids of a corpus in byte planes.

Documents are encoded in ascending order of their ids. The token ids are cut into blocks
of fixed size and transposed: plane k holds byte k of every id. High bytes are nearly
constant and low bytes stay together, so each plane compresses much better than ids in
sequence. Each plane is a zstandard frame.

A chunk holds the blocks of some whole documents, with the place of each document in
it; together the chunks' rows are the index of the store. The rows are kept as Parquet
files, the only files that Spark can write to and read from any store, and any chunk can
be read on its own.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.text import as_bytes

#: Ids in a block, and ids after which a chunk ends with the document that is being added.
BLOCK, CHUNK = 1 << 16, 1 << 20

#: Words that an encoder remembers, at most.
REMEMBERED = 1 << 20

#: Words that are encoded in a row.
ROW = 32


class Encoder:
    """Encodes texts with a byte-level BPE vocabulary of the tokenizers library.

    Such vocabularies never merge across the start of `` word``, a word and the space
    before it, so the library encodes every distinct one once. Where white space meets white
    space or a special token, the cut could fall inside a token; such texts are encoded whole.
    """

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {number: token.content for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        lengths = {number: len(token) for token, number in self.tokenizer.get_vocab().items()}  # a character stands for a byte
        lengths |= {number: len(token.encode()) for number, token in added.items()}
        self.token_bytes = np.zeros(max(lengths) + 1, np.int64)
        self.token_bytes[list(lengths)] = list(lengths.values())
        special = "|".join(map(re.escape, added.values())) or r"\Z"
        self.special = re.compile(special)
        # a space with white space or the text's start before it, and white space, a special token or the text's end behind it
        self.unsafe = re.compile(rf" (?=\s|\Z|{special})(?<!\S )")
        self.place: dict[str, bytes] = {}  # ids of the words that were met lately
        self.older: dict[str, bytes] = {}  # and of those met before them

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(encoded.ids, "<u4").tobytes() for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        met = words & self.older.keys()
        self.place.update((word, self.older[word]) for word in met)
        words = words - met
        # words that can follow each other are encoded in rows, which the library does faster, and cut apart by their bytes
        alone = [word for word in words if not word or word != word.strip() or self.special.search(word)]
        rows = list(words.difference(alone))
        self.place.update(zip(alone, self._whole([" " + word for word in alone])))
        ids = b"".join(self._whole([" " + " ".join(rows[at : at + ROW]) for at in range(0, len(rows), ROW)]))
        word_ends = np.cumsum([len(word.encode()) + 1 for word in rows], dtype=np.int64)
        ends = 4 * (np.searchsorted(np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")]), word_ends) + 1)
        self.place.update((word, ids[start:end]) for word, start, end in zip(rows, [0, *ends.tolist()], ends.tolist()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the library gives them for the whole text without added tokens."""
        if len(self.place) > REMEMBERED // 2:
            self.older, self.place = self.place, {}
        whole = [self.unsafe.search(text) is not None for text in texts]
        words = [[text] if uncut else text.split(" ") for text, uncut in zip(texts, whole)]
        heads = self._whole([first for first, *_ in words])
        new = set()
        for _, *tail in words:
            new.update(filterfalse(self.place.__contains__, tail))
        if new:
            self._learn(new)
        return [
            np.frombuffer(head + b"".join(map(self.place.__getitem__, tail)), "<u4") for head, (_, *tail) in zip(heads, words)
        ]


@lru_cache(maxsize=1)
def shared_encoder(model: bytes) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that words are remembered across tasks."""
    return Encoder(model)


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of every block of ids, block after block."""
    compressor = zstandard.ZstdCompressor(level=3)
    planes = []
    for at in range(0, len(ids), BLOCK):
        block = np.ascontiguousarray(ids[at : at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T)
        planes += [compressor.compress(plane.tobytes()) for plane in block]
    return planes


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    decompressor = zstandard.ZstdDecompressor()
    blocks = [np.zeros(0, "<u4")]
    for at in range(0, len(planes), 4):
        block = np.stack([np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes[at : at + 4]], axis=1)
        blocks.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(blocks)


def write_tokens(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode all documents, each followed by ``end_id``, and write the store to ``path``.

    Documents lie in ascending order of their ids, NULL first; rows with equal ids lie in
    the order of their texts. A NULL text is empty and leaves just the end id.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    id_type = documents.schema[id_column].dataType
    places = T.ArrayType(T.StructType([T.StructField("id", id_type), T.StructField("at", T.LongType()), T.StructField("n", T.LongType())]))
    schema = T.StructType(
        [
            T.StructField("shard", T.IntegerType()),
            T.StructField("chunk", T.IntegerType()),
            T.StructField("n_ids", T.LongType()),
            T.StructField("documents", places),
            T.StructField("planes", T.ArrayType(T.BinaryType())),
        ]
    )

    def run(batches):
        encoder = shared_encoder(model.value)
        shard, chunk, n = TaskContext.get().partitionId(), 0, 0
        own, held = [], []

        def row():
            record = {"shard": shard, "chunk": chunk, "n_ids": n, "documents": held, "planes": pack(np.concatenate(own))}
            return pa.RecordBatch.from_pylist([record], schema=arrow_schema)

        arrow_schema = None
        for batch in batches:
            if arrow_schema is None:
                place = pa.struct([("id", batch.column(0).type), ("at", pa.int64()), ("n", pa.int64())])
                types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(place), pa.list_(pa.binary())]
                arrow_schema = pa.schema(list(zip(schema.names, types)))
            ids = batch.column(0).to_pylist()
            for first in range(0, batch.num_rows, 512):
                texts = [text.decode() for text in as_bytes(batch.column(1).slice(first, 512))]
                for document, encoded in zip(ids[first : first + 512], encoder.encode(texts)):
                    held.append({"id": document, "at": n, "n": len(encoded) + 1})
                    own += [encoded, np.array([end_id], np.uint32)]
                    n += len(encoded) + 1
                    if n >= CHUNK:
                        yield row()
                        chunk, n, own, held = chunk + 1, 0, [], []
        if held:
            yield row()

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(id_column, text_column).repartitionByRange(partitions, id_column)
    ordered = ordered.sortWithinPartitions(id_column, text_column)
    ordered.mapInArrow(run, schema).write.option("compression", "none").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, chunk, start)``: the number of ids before each chunk. Reads no ids."""
    chunks = spark.read.parquet(path).select("shard", "chunk", "n_ids")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")  # a row for each written file
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    shards = shards.select("shard", before.alias("before"))
    return chunks.join(shards, "shard").select("shard", "chunk", (F.col("before") + inside).alias("start"))


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document, from its ids in the store.

    ``start`` counts the ids of all documents before it, and the checksum is over the ids
    as little-endian unsigned 32-bit numbers.
    """
    chunks = spark.read.parquet(path)
    place = chunks.schema["documents"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField(id_column, place["id"].dataType),
            *(T.StructField(name, T.LongType()) for name in ("start", "n_tokens", "ids_crc32")),
        ]
    )

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"])
                held = pa.array(row["documents"], batch.schema.field("documents").type.value_type)
                at, n = (held.field(k).to_numpy() for k in (1, 2))
                sums = [zlib.crc32(ids[first : first + size].tobytes()) for first, size in zip(at.tolist(), n.tolist())]
                columns = [held.field(0), pa.array(at + row["start"]), pa.array(n), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return chunks.join(read_index(spark, path), ["shard", "chunk"]).select("start", "documents", "planes").mapInArrow(run, schema)
