"""Store token ids in flat binary files with Elias-Fano encoded document boundaries.

A store is a folder of shards and a Parquet ``manifest`` that lists them in order. Each shard has two files:

``NAME.ids``
    The concatenated token ids of its documents, as little-endian unsigned 16-bit integers, or 32-bit
    for a larger vocabulary. There is no header, so a trainer can memory-map the file directly.
``NAME.index``
    A header and two Elias-Fano sequences: the document boundaries in the id file, and the
    ``doc_id`` values. For documents of a thousand tokens, a boundary takes about 12 bits instead of 64.

Each task attempt writes to unique file names, and only the attempt that Spark commits is listed in the
manifest. A failed or retried task therefore leaves at worst orphaned files. Tasks open the shards with
PyArrow, so the folder must be on storage that it can access, such as S3, HDFS or a shared mount.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, xxhash64

from flagfall.llm.kernels.arrays import to_binary_array, lengths_to_offsets
from flagfall.llm.kernels.elias_fano import SAMPLE_EVERY, EliasFano
from flagfall.llm.tables import select_id_and_text, materialize_and_cleanup
from flagfall.llm.tasks import Columns, iter_chunks, map_partitions
from flagfall.llm.tokenizing import Encoder
from flagfall.sources import files

SHARD_TOKENS = 1 << 27
MANIFEST_SCHEMA = "shard_no int, name string, first_token bigint, n_tokens bigint, n_documents bigint, index_bytes bigint"

# Magic bytes, bytes per token id, number of documents with a null doc_id, and the first doc_id.
_HEADER = struct.Struct("<4sBIq")
_MAGIC = b"FEF1"


class TokenShard:
    """Random-access reader for one shard's documents, indexed from 0."""

    def __init__(self, folder: str, name: str):
        self._storage, root = _resolve_filesystem(folder)
        self._ids_path = f"{root}/{name}.ids"
        with self._storage.open_input_stream(f"{root}/{name}.index") as stream:
            index = stream.read()
        magic, bytes_per_id, self._unnamed, self._first_doc_id = _HEADER.unpack_from(
            index
        )
        if magic != _MAGIC:
            raise ValueError(f"{name}.index is not the index of a token shard.")
        self._dtype = np.dtype(f"<u{bytes_per_id}")
        self._boundaries, offset = EliasFano.read(index, _HEADER.size)
        self._doc_ids, _ = EliasFano.read(index, offset)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def read(self, start: int, stop: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the ``doc_id`` values, boundaries and token ids of the documents in ``[start, stop)``."""
        bounds = self._boundaries.select(start, stop + 1).view(np.int64)
        start_byte, end_byte = (bounds[[0, -1]] * self._dtype.itemsize).tolist()
        with self._storage.open_input_file(self._ids_path) as file:
            token_ids = np.frombuffer(
                file.read_at(end_byte - start_byte, start_byte), self._dtype
            )
        if token_ids.nbytes != end_byte - start_byte:
            raise ValueError(f"{self._ids_path} is shorter than its index says.")
        doc_id_offsets = self._doc_ids.select(
            max(start - self._unnamed, 0), max(stop - self._unnamed, 0)
        )
        doc_ids = pa.array(doc_id_offsets.view(np.int64) + self._first_doc_id)
        return (
            pa.concat_arrays(
                [pa.nulls(stop - start - len(doc_id_offsets), pa.int64()), doc_ids]
            ),
            bounds,
            token_ids,
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each row's token ids to a new store in ascending ``doc_id`` order, and return its manifest.

    A null text is treated as empty and produces only the end id. Rows with a null ``doc_id`` come first.
    Rows with duplicate ids are all written, ordered by a hash of their text. Other columns are ignored, and
    empty input produces a store with no shards. Raises ``FileExistsError`` if the folder already has a store.

    Texts are range-partitioned by id in a single shuffle and tokenized as they stream into the files.
    A shard is closed once it reaches ``shard_tokens`` tokens; documents are never split across shards.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store.")
    files.make_folder(spark, folder)
    sort_keys = [col("doc_id"), col("tie")]
    sorted_texts = (
        select_id_and_text(documents)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
    )
    sorted_texts = sorted_texts.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", spark_partition_id().alias("part")
    )
    write_partition = partial(
        _write_shards,
        folder=files.qualify_path(spark, folder),
        encoder=encoder,
        shard_tokens=shard_tokens,
    )
    schema = "part int, part_shard int, name string, n_tokens bigint, n_documents bigint, index_bytes bigint"
    shard_metadata = materialize_and_cleanup(
        map_partitions(sorted_texts, write_partition, schema)
    )

    # This running sum is the only serial step, and it processes just one row per shard.
    shard_window = Window.orderBy("part", "part_shard")
    manifest = shard_metadata.select(
        (row_number().over(shard_window) - 1).alias("shard_no"),
        "name",
        (F.sum("n_tokens").over(shard_window) - col("n_tokens")).alias("first_token"),
        "n_tokens",
        "n_documents",
        "index_bytes",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        files.literal(f"{folder}/manifest")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's documents, using one task per shard.

    The columns are ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, and
    ``ids`` (little-endian unsigned 32-bit integers packed into one binary value).
    """
    manifest = read_manifest(spark, folder)
    shards = manifest.repartitionById(max(manifest.count(), 1), "shard_no")
    read_partition = partial(_read_shards, folder=files.qualify_path(spark, folder))
    return map_partitions(
        shards,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style folder URI to an Arrow filesystem and path."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, shard_tokens: int
) -> Iterator[Columns]:
    filesystem, root = _resolve_filesystem(folder)
    chunks = iter_chunks(batches)
    for shard_index, first_chunk in enumerate(chunks):
        partition_id = first_chunk["part"][0].as_py()
        name = f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}"
        doc_ids, lengths, n_tokens = [], [], 0
        with filesystem.open_output_stream(f"{root}/{name}.ids") as stream:
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = encoder.encode(chunk["text"])
                stream.write(token_ids)
                doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
                lengths.append(np.diff(offsets))
                n_tokens += len(token_ids)
                if n_tokens >= shard_tokens:
                    break
        boundaries = lengths_to_offsets(np.concatenate(lengths))
        index = _encode_index(boundaries, np.concatenate(doc_ids), encoder.dtype)
        with filesystem.open_output_stream(f"{root}/{name}.index") as stream:
            stream.write(index)
        yield {
            "part": [partition_id],
            "part_shard": [shard_index],
            "name": [name],
            "n_tokens": [n_tokens],
            "n_documents": [len(boundaries) - 1],
            "index_bytes": [len(index)],
        }


def _encode_index(
    boundaries: np.ndarray, doc_ids: np.ndarray, dtype: np.dtype
) -> bytes:
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    header = _HEADER.pack(
        _MAGIC, dtype.itemsize, len(boundaries) - 1 - len(doc_ids), first_doc_id
    )
    doc_id_offsets = (doc_ids - first_doc_id).view(np.uint64)
    return (
        header
        + EliasFano.encode(boundaries).to_bytes()
        + EliasFano.encode(doc_id_offsets).to_bytes()
    )


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(folder, entry["name"])
        for start in range(0, len(shard), SAMPLE_EVERY):
            doc_ids, bounds, token_ids = shard.read(
                start, min(start + SAMPLE_EVERY, len(shard))
            )
            yield {
                "doc_id": doc_ids,
                "start": entry["first_token"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(token_ids.astype("<u4"), bounds - bounds[0]),
            }
