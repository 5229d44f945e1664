"""Helpers for Python tasks on Arrow batches: distributing code to executors and viewing columns as NumPy arrays."""

import io
import threading
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from marketsift.sources.files import create_file, qualified_uri
from marketsift.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = WeakSet()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    context = spark.sparkContext
    with _distribution_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if context in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}.zip"
        create_file(spark, path, zip_buffer.getvalue())
        context.addPyFile(qualified_uri(spark, path))
        _contexts_with_library.add(context)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their start offsets, followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the byte ranges between consecutive offsets. The inverse of ``flatten_bytes``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items with a total size of at most ``max_size``. A larger item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split non-null texts into consecutive chunks of at most ``max_bytes``. A longer text gets its own chunk."""
    for start, stop in chunk_ranges(flatten_bytes(texts)[1], max_bytes):
        yield texts[start:stop]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace, returning a flat array of words and the offsets delimiting each text."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that differ from their predecessor. The first element is always True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed
