"""Read files of any size from an archive table of variable-length byte blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    encode,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ringledger.functions.charsets import MAX_CONTINUATION_BYTES, bytes_as_latin1
from ringledger.operators.skew import lookup_join
from ringledger.sources.landing import RANGE_BYTES, FetchResult
from ringledger.storage import materialize


class ArchiveZone:
    """A file source backed by blocks with ``block_id``, ``path``, ``byte_offset`` and ``content``.

    A file takes its ``channel`` and ``stated_charset`` from its first block. It is unreadable if
    its blocks have gaps, overlaps or duplicates. Blocks are split into fixed-size ranges by offset
    alone, so no task needs a whole file and the result is independent of block boundaries.
    """

    def __init__(self, blocks: DataFrame, range_bytes: int = RANGE_BYTES):
        if range_bytes < 4 or range_bytes % 2:
            raise ValueError("a range has an even number of bytes, four at least")
        self._blocks = blocks
        self._range_bytes = range_bytes

    def files(self) -> DataFrame:
        """Return each file's ``path``, ``channel`` and ``stated_charset``."""
        first = min_by(
            struct("channel", "stated_charset"), struct("byte_offset", "block_id")
        )
        return (
            self._blocks.groupBy("path")
            .agg(first.alias("first"))
            .select("path", "first.*")
        )

    def fetch(self, paths: DataFrame, work_folder: str) -> FetchResult:
        requested_files = self.files().join(
            paths.select("path").distinct(), "path", "left_semi"
        )
        requested_files = materialize(requested_files, f"{work_folder}/wanted")
        blocks = self._blocks.select("block_id", "path", "byte_offset", "content")
        blocks = lookup_join(blocks, requested_files, "path", spread_by=["block_id"])

        size = self._range_bytes
        start = col("byte_offset")
        offset = col("offset")
        first = start - MAX_CONTINUATION_BYTES
        last = start + greatest(length("content") - 1, lit(0))
        range_indices = sequence(
            *(greatest(floor(bound / size), lit(0)) for bound in (first, last))
        )
        # Preserve negative offsets so that those blocks fail the contiguity check.
        chunk_start = when(start < 0, start).otherwise(greatest(start, offset))
        max_length = (
            least(offset + size - chunk_start, lit(size)) + MAX_CONTINUATION_BYTES
        )
        chunk_bytes = substring(
            "content", (chunk_start - start + 1).cast("int"), max_length.cast("int")
        )
        chunk = struct(
            start, "block_id", chunk_start.alias("start"), chunk_bytes.alias("bytes")
        )
        ranges = (
            blocks.withColumn("position", explode(range_indices))
            .withColumn("offset", col("position") * size)
            .groupBy(*requested_files.columns, "position", "offset")
            .agg(sort_array(collect_list(chunk)).alias("pieces"))
            .withColumn("bytes", _concat_if_contiguous(col("pieces"), offset))
            .withColumns(
                {
                    "content": substring("bytes", 1, size),
                    "ahead": substring("bytes", size + 1, MAX_CONTINUATION_BYTES),
                    "is_locked": lit(False),
                }
            )
        )
        return FetchResult(
            ranges=materialize(ranges.drop("pieces", "bytes"), f"{work_folder}/ranges")
        )


def _concat_if_contiguous(chunks: Column, offset: Column) -> Column:
    """Concatenate sorted byte chunks, or return null if they are not contiguous from ``offset``."""

    def advance_offset(expected: Column, chunk: Column) -> Column:
        return when(chunk["start"] == expected, expected + length(chunk["bytes"]))

    texts = transform(chunks, lambda chunk: bytes_as_latin1(chunk["bytes"]))
    concatenated = encode(array_join(texts, ""), "ISO-8859-1")
    return when(aggregate(chunks, offset, advance_offset).isNotNull(), concatenated)
