"""Binary token files: the concatenated token ids of many documents, with Elias-Fano encoded document boundaries.

    <folder>/shards/<name>.tokens   token ids; encoded document offsets; encoded doc_ids; trailer
    <folder>/manifest/              Parquet, one row per shard: its name, doc_id range and global token offset

All numbers are little-endian, and each section of a shard is 8-byte aligned. A trainer can memory-map a shard and
open it with ``Shard``. At a thousand tokens per document, an offset takes 12 or 13 bits instead of 64.

Each task attempt writes uniquely named files, and only shards listed in the manifest are read. Spark commits the
manifest last, so lost executors and speculative tasks leave at most some orphaned files.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from flowcast.llm.arrays import split_batches
from flowcast.llm.columns import to_utf8_bytes
from flowcast.llm.elias_fano import EliasFano, encode
from flowcast.llm.vocabulary import BATCH_BYTES, Vocabulary
from flowcast.operators.running import with_running_aggregates
from flowcast.session import shuffle_partitions, materialise
from flowcast.sources.files import find, qualify_path

SHARD_TOKENS = 1 << 25

# Token count, NumPy dtype of the token ids, and magic bytes.
_TRAILER_FORMAT = "<Q8s8s"
_MAGIC = b"EFTOKEN1"

_SHARD_SCHEMA = "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, task_order int"
_DOCS_PER_BATCH = 1024


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each row's ``text``, append the end token, and write the ids to ``folder`` by ascending ``doc_id``.

    A shard is closed after the batch that brings it to ``shard_tokens``, so documents never span shards. A null text
    yields only the end token. Rows with a duplicate ``doc_id`` are all written, ordered by text hash, and rows with a
    null ``doc_id`` come last. Other columns are ignored. Raises ``FileExistsError`` if the folder has a manifest.
    """
    spark = docs.sparkSession
    if find(spark, folder, "manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        file_system, path = _open(shards_uri)
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in split_batches(batches, "text", BATCH_BYTES)
        )
        for task_order, first_batch in enumerate(encoded):
            name = f"{uuid.uuid4().hex}.tokens"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{name}") as stream:
                stats = _write_shard(
                    stream,
                    chain([first_batch], encoded),
                    vocabulary.id_type,
                    shard_tokens,
                )
            columns = [
                pa.array([name]),
                *(pa.array([stat], pa.int64()) for stat in stats),
                np.int32([task_order]),
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in _SHARD_SCHEMA.split(",")]
            )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards = materialise(
        docs.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, _SHARD_SCHEMA)
        .withColumn("task", spark_partition_id())
    )
    manifest = with_running_aggregates(
        shards, [], ["task", "task_order"], {"start": ("sum", col("n_tokens"))}
    )
    manifest.drop("task", "task_order").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, the global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the width stored in the files.
    """
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _open(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['shard']}") as file:
                shard = Shard(file.read_buffer())
            for first in range(0, len(shard), _DOCS_PER_BATCH):
                yield _read_document_batch(
                    shard,
                    first,
                    min(first + _DOCS_PER_BATCH, len(shard)),
                    entry["start"],
                )

    manifest = spark.read.schema("shard string, start long").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartitionByRange(shuffle_partitions(spark), "start")
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """Reader for one shard, backed by bytes or a memory map. ``shard[i]`` returns the i-th document's token ids."""

    def __init__(self, content):
        data = np.frombuffer(content, np.uint8)
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        if len(data) < trailer_size or data[-len(_MAGIC) :].tobytes() != _MAGIC:
            raise ValueError("not a complete token shard")
        n_tokens, id_type, _ = struct.unpack(_TRAILER_FORMAT, data[-trailer_size:])
        self.ids = np.frombuffer(content, id_type.rstrip(b"\0").decode(), n_tokens)
        words = data.view("<u8")[-(-self.ids.nbytes // 8) :]
        self.offsets = EliasFano(words)
        self.doc_ids = EliasFano(words[self.offsets.n_words :])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        index = self.doc_ids.find(doc_id)
        if index is None:
            raise KeyError(doc_id)
        return self[index]


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_shard(
    stream, encoded_batches: Iterable[tuple], id_type: str, shard_tokens: int
) -> tuple:
    """Write batches until the shard is full. Return its min and max doc_id, document count and token count."""
    doc_ids, offsets = [], [0]
    for batch_doc_ids, ids, batch_offsets in encoded_batches:
        stream.write(ids)
        doc_ids += batch_doc_ids.drop_null().to_pylist()
        offsets += (offsets[-1] + batch_offsets[1:]).tolist()
        if offsets[-1] >= shard_tokens:
            break
    stream.write(bytes(-stream.tell() % 8))
    stream.write(encode(offsets))
    stream.write(encode(doc_ids))
    stream.write(struct.pack(_TRAILER_FORMAT, offsets[-1], id_type.encode(), _MAGIC))
    return (
        min(doc_ids, default=None),
        max(doc_ids, default=None),
        len(offsets) - 1,
        offsets[-1],
    )


def _read_document_batch(
    shard: Shard, first: int, stop: int, shard_start: int
) -> pa.RecordBatch:
    offsets = np.array([shard.offsets[index] for index in range(first, stop + 1)])
    doc_ids = [
        shard.doc_ids[index] if index < len(shard.doc_ids) else None
        for index in range(first, stop)
    ]
    ids = [
        shard.ids[start:end].astype("<u4").tobytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    columns = [
        pa.array(doc_ids, pa.int64()),
        shard_start + offsets[:-1],
        np.diff(offsets),
        pa.array(ids),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
