"""A Parquet table with exactly-once batch upserts, even when batches are replayed or interrupted."""

import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketsift.sources.files import create_file, list_names
from marketsift.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Number of parts at one level that are compacted into one part at the next. Existing tables depend on this value.
FOLD = 8


class MergedTable:
    """Merge-on-read upserts on plain Parquet. Supports one writer at a time.

    ``combine`` reduces rows to one per key and must give the same result however they are batched. A merge
    normally writes only its own rows, as a part that is combined with earlier parts at read time. Every
    eighth merge compacts the last eight into one part, every sixty-fourth compacts eight of those, and so
    on, so the amortized cost of a merge scales with batch size rather than table size.

    A batch is committed once its part's marker file appears in the ``merged`` folder. Each attempt writes
    a new part and nothing is overwritten, so an interrupted merge leaves the table unchanged,
    and DataFrames from earlier reads remain valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        # One committed part per merge, in order, named by merge number, attempt ID and batch ID.
        self._written = list_names(spark, f"{path}/merged")
        self.batches = {part_name.split("-", 2)[2] for part_name in self._written}

    def merge(self, batch_id: str, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Does nothing if ``batch_id`` is already committed."""
        if batch_id in self.batches:
            log.info("batch %s is already merged into %s", batch_id, self._path)
            return
        merge_number = len(self._written) + 1
        if merges_to_compact := _active_merges(merge_number - 1) - _active_merges(
            merge_number
        ):
            rows = self._combine(self._read(merges_to_compact).unionByName(rows))
        part_name = f"{merge_number:010}-{uuid.uuid4().hex}-{batch_id}"
        rows.write.parquet(f"{self._path}/parts/{part_name}")
        create_file(self._spark, f"{self._path}/merged/{part_name}")
        self._written.append(part_name)
        self.batches.add(batch_id)
        log.info("merged batch %s into %s", batch_id, self._path)

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge, with one row per key."""
        merges = _active_merges(len(self._written))
        if not merges:
            return create_small_dataframe(self._spark, [], self._schema)
        return (
            self._read(merges)
            if len(merges) == 1
            else self._combine(self._read(merges))
        )

    def _read(self, merges: Iterable[int]) -> DataFrame:
        part_paths = [
            f"{self._path}/parts/{self._written[merge_number - 1]}"
            for merge_number in sorted(merges)
        ]
        return self._spark.read.schema(self._schema).parquet(*part_paths)


def _active_merges(merge_count: int) -> set[int]:
    """Return the merge numbers of the live parts. Each base-``FOLD`` digit of the count is one level's part count."""
    merges, span = set(), 1
    while merge_count:
        while merge_count % (span * FOLD):
            merges.add(merge_count)
            merge_count -= span
        span *= FOLD
    return merges
