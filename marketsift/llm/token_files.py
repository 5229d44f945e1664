"""Store a corpus as compressed token ID shards, sorted by document ID.

A directory holds the shards and a Parquet ``manifest`` listing each shard with its starting token offset
in the corpus. Each task attempt writes to unique file names, and Spark commits the manifest from
successful attempts only, so orphaned files from a lost executor are never read.

Within a shard, token IDs are concatenated and split into fixed-size chunks. Each chunk is transposed
into byte or bit planes, and each plane is compressed as a zstandard frame. The high-order planes
are nearly constant and compress very well. All integers are little-endian::

    frames            ordered by chunk, then by plane
    chunk index       int64 byte offset per frame, plus the end offset of the last frame
    document offsets  int64 token offset per document, plus the total token count
    document IDs      int64 per document
    null ID mask      one byte per document
    trailer           plane bits, tokens per chunk, frame count, document count (int64 each), magic bytes
"""

import struct
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from marketsift.llm.tasks import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_ranges,
    distribute_library,
)
from marketsift.llm.tokenizing import (
    ID_TYPE,
    Encoding,
    encode_batches,
    count_tokens,
    select_texts,
    resolve_tokenizer_path,
)
from marketsift.operators.ordering import running_total
from marketsift.sources.files import list_names, qualified_uri
from marketsift.workspace import new_scratch_path, stage_as_table

_MAGIC = b"TOKPLAN1"
_TRAILER = struct.Struct("<4q8s")
_INT64_DTYPE = np.dtype("<i8")

IDS_PER_FILE = 1 << 26

_IDS_PER_BATCH = 1 << 21
_MANIFEST_SCHEMA = "file string, start long, n_ids long, n_documents long"


# --- Shard format


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk size in tokens and plane width in bits (8 for byte planes, 1 for bit planes)."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8

    def __post_init__(self):
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("chunk_ids must be positive, and plane_bits 1 or 8")

    @property
    def planes(self) -> int:
        """The number of planes in a chunk."""
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token IDs into one row of bytes per plane, least significant first."""
        planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        return planes

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct ``count`` token IDs from their planes."""
        if self.plane_bits == 1:
            bits = np.unpackbits(
                np.stack(planes), axis=1, count=count, bitorder="little"
            )
            planes = list(np.packbits(bits, axis=0, bitorder="little"))
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()


def write_shard(
    file: pa.NativeFile, batches: Iterable[pa.RecordBatch], layout: PlaneLayout
) -> tuple[int, int]:
    """Stream one or more ``(doc_id, ids)`` batches to a shard and return the document and token counts."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frame_sizes = []
    doc_ids = []
    doc_sizes = []
    pending = np.zeros(0, ID_TYPE)

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_ids):
            planes = layout.split(ids[start : start + layout.chunk_ids])
            frame_sizes.extend(
                file.write(compressor.compress(plane)) for plane in planes
            )

    for batch in batches:
        data, offsets = flatten_bytes(batch["ids"])
        # Copy the column, since a slice would keep the whole input batch in memory.
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        doc_sizes.append(np.diff(offsets) // ID_TYPE.itemsize)
        pending = np.concatenate([pending, data.view(ID_TYPE)])
        full_chunks, pending = np.split(
            pending, [len(pending) - len(pending) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
    write_chunks(pending)

    all_doc_ids = pa.concat_arrays(doc_ids)
    doc_offsets = sizes_to_offsets(np.concatenate(doc_sizes))
    for section in (
        sizes_to_offsets(frame_sizes),
        doc_offsets,
        all_doc_ids.fill_null(0).to_numpy(),
    ):
        file.write(section.astype(_INT64_DTYPE).tobytes())
    file.write(all_doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
    file.write(
        _TRAILER.pack(
            layout.plane_bits,
            layout.chunk_ids,
            len(frame_sizes),
            len(all_doc_ids),
            _MAGIC,
        )
    )
    return len(all_doc_ids), int(doc_offsets[-1])


class ShardReader:
    """Random-access reader for a shard's ``doc_ids``, document offsets (``starts``) and token ranges."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        plane_bits, chunk_size, n_frames, n_docs, _ = _TRAILER.unpack(trailer)
        n_entries = n_frames + 2 * n_docs + 2
        index_size = n_entries * _INT64_DTYPE.itemsize + n_docs
        index = file.read_at(index_size, trailer_offset - index_size)
        self._file = file
        self._layout = PlaneLayout(chunk_size, plane_bits)
        self._frames, self.starts, doc_ids = np.split(
            np.frombuffer(index, _INT64_DTYPE, n_entries),
            [n_frames + 1, n_entries - n_docs],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=index_size - n_docs)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at shard offsets ``[start, stop)``, reading only the overlapping chunks."""
        chunk_size, stop = self._layout.chunk_ids, min(stop, self.starts[-1])
        if start >= stop:
            return np.zeros(0, ID_TYPE)
        chunks = np.concatenate(
            [
                self._chunk(i)
                for i in range(start // chunk_size, (stop - 1) // chunk_size + 1)
            ]
        )
        return chunks[start % chunk_size :][: stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self._layout
        offsets = self._frames[chunk_index * layout.planes :][: layout.planes + 1]
        compressed = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        frames = np.split(compressed, offsets[1:-1] - offsets[0])
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return layout.join(
            planes,
            min(layout.chunk_ids, self.starts[-1] - chunk_index * layout.chunk_ids),
        )


# --- Corpus I/O


def _take_file_batches(batches: Batches, file_ids: int) -> Batches:
    remaining_bytes = file_ids * ID_TYPE.itemsize
    while remaining_bytes > 0 and (batch := next(batches, None)) is not None:
        remaining_bytes -= batch["ids"].total_values_length
        yield batch


def _write_files(
    batches: Batches,
    folder: str,
    encoding: Encoding,
    layout: PlaneLayout,
    file_ids: int,
) -> Batches:
    file_system, root = FileSystem.from_uri(folder)
    encoded = encode_batches(batches, encoding)
    for shard_index, first_batch in enumerate(encoded):
        name = f"part-{TaskContext.get().partitionId():010}-{shard_index:06}-{uuid.uuid4().hex}.tokens"
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{name}") as file:
            n_docs, n_tokens = write_shard(
                file,
                _take_file_batches(chain([first_batch], encoded), file_ids),
                layout,
            )
        yield pa.record_batch(
            {"file": [name], "n_ids": [n_tokens], "n_documents": [n_docs]}
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    layout: PlaneLayout = PlaneLayout(),
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize documents and write the shards to an empty directory, in ascending ``doc_id`` order.

    Shards roll over at a document boundary after about ``file_ids`` tokens. Null or empty text produces only
    the end-of-document token, and long documents may span multiple chunks. Null document IDs sort first.
    Rows with duplicate IDs are all written, ordered by text. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    folder = qualified_uri(spark, path)
    broadcast_encoding = encoding.shipped(spark)
    write = partial(
        _write_files,
        folder=folder,
        encoding=broadcast_encoding,
        layout=layout,
        file_ids=file_ids,
    )
    distribute_library(spark)
    files = stage_as_table(
        sorted_docs.mapInArrow(write, "file string, n_ids long, n_documents long")
    )
    totals = running_total(files, [], ["file"], "n_ids")
    manifest = totals.select(
        "file",
        (col("running_total") - col("n_ids")).alias("start"),
        "n_ids",
        "n_documents",
    )
    manifest.write.parquet(f"{path}/manifest")


def _read_files(batches: Batches, folder: str) -> Batches:
    file_system, root = FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{entry['file']}") as file:
            shard = ShardReader(file)
            for start, stop in chunk_ranges(shard.starts, _IDS_PER_BATCH):
                offsets = shard.starts[start : stop + 1]
                ids = unflatten_bytes(
                    shard.ids(offsets[0], offsets[-1]),
                    (offsets - offsets[0]) * ID_TYPE.itemsize,
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:stop],
                        "start": offsets[:-1] + entry["start"],
                        "ids": ids,
                    }
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus token offset (``start``) and ``ids`` in the ``tokenize`` format."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    files = manifest.repartitionByRange(max(1, manifest.count()), col("start"))
    read = partial(_read_files, folder=qualified_uri(spark, path))
    distribute_library(spark)
    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def stored_token_ids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write byte-level BPE shards, then read back each document's offset, token count and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = out or new_scratch_path(spark)
    write_token_files(
        docs, folder, Encoding(resolve_tokenizer_path("byte_bpe_50k.json"))
    )

    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id",
        "start",
        count_tokens().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
