"""Shuffle fixed-size records that are too small and numerous to be individual Spark rows.

Each task packs its records for a bucket into one compressed row, which is only efficient with many
records per bucket. When the bucket count is high, buckets are therefore split into groups of about
sqrt(buckets). A task sends a group's records to one relay partition, which forwards them in a
second shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PACKED_SCHEMA = "task int, records binary"


@dataclass(frozen=True)
class PackedShuffle:
    """Routes NumPy records of dtype ``record`` to the partition given by their ``bucket`` field.

    Up to ``fan_out`` buckets need only one shuffle. Tasks unpack about ``limit`` records at a time.
    """

    record: np.dtype
    buckets: int
    fan_out: int
    limit: int

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to buckets by their high bits, the best distributed in a polynomial hash."""
        return (hashes >> 32) * self.buckets >> 32

    def pack(self, records: np.ndarray, relay_index: int) -> pa.RecordBatch:
        """Pack records into ``PACKED_SCHEMA`` rows, addressed to one relay in each bucket group.

        ``relay_index`` selects the relay, modulo the group size. It should vary across tasks, but
        must stay the same when a task is retried.
        """
        group_starts = records["bucket"] // self._group * self._group
        return self._rows(records, group_starts + relay_index % self._group)

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Shuffle the records into one partition per bucket, as ``PACKED_SCHEMA`` rows."""
        if self._group > 1:
            num_relays = ceil(self.buckets / self._group) * self._group
            packed = packed.repartitionById(num_relays, "task").mapInArrow(
                self._pass_on, PACKED_SCHEMA
            )
        return packed.repartitionById(self.buckets, "task")

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        buffer, num_records = [], 0
        for payload in (
            payload for batch in batches for payload in batch["records"].to_pylist()
        ):
            byte_planes = np.frombuffer(decompress(payload), np.uint8).reshape(
                self.record.itemsize, -1
            )
            buffer.append(np.frombuffer(byte_planes.T.tobytes(), self.record))
            num_records += byte_planes.shape[1]
            if num_records > self.limit:
                yield np.concatenate(buffer)
                buffer, num_records = [], 0
        if buffer:
            yield np.concatenate(buffer)

    @property
    def _group(self) -> int:
        return 1 if self.buckets <= self.fan_out else ceil(sqrt(self.buckets))

    def _pass_on(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in self.unpack(batches):
            yield self._rows(records, records["bucket"])

    def _rows(self, records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
        """Build one row per partition, transposing bytes so near-constant fields compress well."""
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
            kind="stable",
        )
        partition_ids = partition_ids[order]
        sorted_records = records.take(order)
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        chunks = np.split(
            sorted_records.view(np.uint8).reshape(-1, self.record.itemsize), starts
        )[1:]
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = pa.array(
            [compress(chunk.T.tobytes()) for chunk in chunks], pa.binary()
        )
        return pa.record_batch(
            {"task": partition_ids[starts].astype(np.int32), "records": payloads}
        )
