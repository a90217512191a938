"""Store token ids in compressed binary shards that support random access.

A store is a folder of shards and a Parquet ``manifest`` that lists them. Each shard is
little-endian and has these sections, in order:

    chunks          a fixed number of ids each, as one zstandard frame per bit or byte plane
    chunk index     uint64: the start offset of each frame, then the end offset of the last
    document index  int64: all document ids, then each document's end token offset in the shard
    footer          see ``_FOOTER_FORMAT``
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    slice_by_weight,
)
from cohortscan.llm.corpus import doc_id, text_hash, sanitize_text
from cohortscan.llm.planes import compress_planes, decompress_planes
from cohortscan.llm.tokenizing import Tokenizer
from cohortscan.operators.joins import repartition_across_cluster
from cohortscan.sources.files import Files, require_plain_path
from cohortscan.sources.task_files import open_file, write_file

# Token count, document count, leading null id count, ids per chunk, bytes per id, bits per plane, magic.
_FOOTER_FORMAT = "<QQQIBB8s"
_MAGIC = b"PLANES01"
_MANIFEST_SCHEMA = "shard bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class ShardLayout:
    """Shard write options. Smaller chunks make random reads cheaper but compress less well."""

    chunk_tokens: int = 1 << 17
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_tokens < 1:
            raise ValueError("planes have 1 or 8 bits, and chunks at least one token")


class ShardReader:
    """Random-access reader for an open shard. It doesn't need Spark, so data loaders can use it."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = source.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a token shard, or an incomplete one")
        (
            self.n_tokens,
            n_docs,
            n_null_ids,
            self._chunk_tokens,
            id_bytes,
            self._plane_bits,
            _,
        ) = struct.unpack(_FOOTER_FORMAT, footer)
        self._planes = 8 * id_bytes // self._plane_bits
        n_offsets = -(-self.n_tokens // self._chunk_tokens) * self._planes + 1
        index_bytes = 8 * (n_offsets + 2 * n_docs)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._frames, ids, ends = np.split(index, [n_offsets, n_offsets + n_docs])
        self.doc_ids = pa.array(ids, mask=np.arange(n_docs) < n_null_ids)
        self.doc_offsets = np.concatenate([[0], ends])

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        offsets = self._frames[
            chunk_idx * self._planes : (chunk_idx + 1) * self._planes + 1
        ]
        content = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = [content[start:stop] for start, stop in pairwise(offsets - offsets[0])]
        count = min(self._chunk_tokens, self.n_tokens - chunk_idx * self._chunk_tokens)
        return decompress_planes(frames, count, self._plane_bits)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"no tokens {start} to {stop} among {self.n_tokens}")
        first_chunk, offset = divmod(start, self._chunk_tokens)
        chunks = map(
            self._chunk, range(first_chunk, (stop - 1) // self._chunk_tokens + 1)
        )
        return np.concatenate(list(chunks), dtype="<u4")[offset : offset + stop - start]


def _serialize_shard(
    encoded: Iterable, id_bytes: int, layout: ShardLayout, output: pa.NativeFile
) -> dict:
    frame_sizes, doc_id_arrays, lengths = [], [], []

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_tokens):
            chunk = ids[start : start + layout.chunk_tokens]
            frames = compress_planes(chunk, layout.plane_bits, layout.level)
            frame_sizes.extend(map(output.write, frames))

    buffer = np.empty(0, f"<u{id_bytes}")
    for batch, ids, offsets in encoded:
        doc_id_arrays.append(batch["doc_id"])
        lengths.append(np.diff(offsets))
        buffer = np.concatenate([buffer, ids], dtype=buffer.dtype)
        full_chunks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % layout.chunk_tokens]
        )
        write_chunks(full_chunks)
    write_chunks(buffer)

    doc_ids = pa.concat_arrays(doc_id_arrays)
    ends = np.cumsum(np.concatenate(lengths))
    index = [lengths_to_offsets(frame_sizes), doc_ids.fill_null(0).to_numpy(), ends]
    output.write(np.concatenate(index, dtype="<i8"))
    layout_fields = (layout.chunk_tokens, id_bytes, layout.plane_bits)
    output.write(
        struct.pack(
            _FOOTER_FORMAT,
            ends[-1],
            len(doc_ids),
            doc_ids.null_count,
            *layout_fields,
            _MAGIC,
        )
    )
    return {"n_docs": len(doc_ids), "n_tokens": int(ends[-1]), "n_bytes": output.tell()}


def get_shard_path(folder: str, shard_id: int) -> str:
    """Return the path of a shard within the store."""
    return f"{folder}/shard-{shard_id:06}.planes"


def _write_shard(
    folder: str, tokenizer: Tokenizer, layout: ShardLayout, batches: Batches
) -> Batches:
    encoded = tokenizer.encode(batches)
    if first := next(encoded, None):
        shard_id = TaskContext.get().partitionId()
        serialize = partial(
            _serialize_shard, chain([first], encoded), tokenizer.id_bytes, layout
        )
        stats = write_file(get_shard_path(folder, shard_id), serialize)
        yield pa.RecordBatch.from_pylist([{"shard": shard_id, **stats}])


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each ``text`` and write the ids to a new store, in ascending ``doc_id`` order.

    Each shuffle partition becomes one shard. A null or empty text is stored as just the
    end-of-document id, and a long text spans chunks. Null document ids sort first. Documents with
    duplicate ids are all stored, ordered by text hash. Empty input produces a store with no shards.
    """
    files = Files(docs_df.sparkSession)
    require_plain_path(f"{folder}/")
    files.require_absent(folder)
    folder = files.ensure_folder(folder)
    input_df = docs_df.select(
        doc_id(), text_hash(), F.spark_partition_id().alias("origin"), sanitize_text()
    )
    # Salt with the source partition id so that even heavily duplicated rows can spread across shards.
    partitioned_df = input_df.repartitionByRange("doc_id", "text_hash", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    manifest_df = sorted_df.mapInArrow(
        partial(_write_shard, folder, tokenizer, layout), _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``shard`` with its sizes and its global token offset, ``first_token``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS first_token"
    )


def _read_shards(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(get_shard_path(folder, entry["shard"])) as source:
            reader = ShardReader(source)
            for doc_slice in slice_by_weight(
                np.diff(reader.doc_offsets), _TOKENS_PER_READ
            ):
                offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = to_binary_array(
                    reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                start = entry["first_token"] + offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": reader.doc_ids[doc_slice], "start": start, "ids": ids}
                )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and ends with the end-of-document id.
    """
    manifest_df = repartition_across_cluster(read_manifest(spark, folder), "shard")
    read_partition = partial(_read_shards, Files(spark).address(folder))
    return manifest_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
