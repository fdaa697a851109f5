"""Store a corpus as a single stream of token ids in searchable wavelet-matrix shards.

The output folder contains ``shards/*.wavelet`` and a Parquet ``manifest``. The manifest is written
last and is the source of truth for committed shards, so orphan files from failed or retried tasks
are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from ringledger.llm.batches import to_binary_array, chunk_batches, iter_chunk_slices
from ringledger.llm.columns import sanitize_text
from ringledger.llm.tokenizing import ID_TYPE, encoder
from ringledger.llm.wavelet import DOCUMENT_DTYPE, WaveletMatrix, encode_shard
from ringledger.shipping import ship_package
from ringledger.sources.folders import resolve_file_system
from ringledger.storage import Location, materialize, read_parquet, scratch_folder

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"
_TASK_MANIFEST_SCHEMA = (
    "task int, file string, start bigint, n_tokens bigint, n_documents bigint"
)
_SHARDS_PER_TASK = 16
# Each distinct word is looked up once per chunk, so larger chunks need fewer lookups overall.
_ENCODE_CHUNK_BYTES = 12 * 1024 * 1024


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> "TokenShards":
    """Tokenize each full text, append ``end_id``, and write shards ordered by ``doc_id``.

    ``tokenizer_path`` points to a ``tokenizers`` file, and ``folder`` must be a new folder
    accessible to all executors. Documents never span shards, and a shard has at most
    ``shard_tokens`` ids unless a single document exceeds that. Null text is treated as empty, so
    its document contains only the end id. Null ids sort first. Rows with the same id are all
    stored, contiguously. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} holds token shards already")
    folder = Location(spark, folder).absolute()
    ship_package(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(folder)
        fs.create_dir(f"{root}/shards")
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard in _split_into_shards(
            _encode_batches(batches, tokenizer_path, end_id), shard_tokens
        ):
            ids = shard["ids"].combine_chunks()
            shard_path = (
                f"shards/{partition_id:06}-{start:012}-{uuid.uuid4().hex}.wavelet"
            )
            with fs.open_output_stream(f"{root}/{shard_path}") as file:
                file.write(
                    encode_shard(ids.flatten().to_numpy(), _document_table(shard))
                )
            n_tokens = len(ids.flatten())
            entry = {"file": [shard_path], "start": [start], "n_tokens": [n_tokens]}
            yield pa.record_batch(
                {"task": np.int32([partition_id]), **entry, "n_documents": [len(ids)]}
            )
            start += n_tokens

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    # The last two keys let rows with the same id, including exact duplicates, span partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = texts_df.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with scratch_folder(spark) as scratch:
        manifest_df = materialize(
            sorted_df.mapInArrow(write_partition, _TASK_MANIFEST_SCHEMA),
            f"{scratch}/written",
        )
        _with_global_offsets(manifest_df).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


@dataclass(frozen=True)
class TokenShards:
    """Query interface for a stored token stream. Positions are global offsets into the stream."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start``, ``n_tokens`` and ``n_documents``."""
        return read_parquet(self.spark, f"{self.folder}/manifest", _MANIFEST_SCHEMA)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (little-endian uint32, including the end id)."""

        def read_shard(shard: WaveletMatrix, shard_start: int) -> dict:
            offsets = np.append(0, shard.documents["end"])
            ids = to_binary_array(
                shard.decode().astype(ID_TYPE, copy=False), offsets
            ).cast(pa.binary())
            return {
                "doc_id": _ids_of(shard.documents),
                "start": shard_start + offsets[:-1],
                "ids": ids,
            }

        return self._each_shard(read_shard, "doc_id bigint, start bigint, ids binary")

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token`` in ``[start, stop)``, reading only overlapping shards."""

        def read_shard(shard: WaveletMatrix, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, shard.length)
            )
            return {
                "position": shard_start + positions,
                "token": shard.access(positions).astype(np.int64),
            }

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._each_shard(read_shard, "position bigint, token bigint", overlaps)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token`` without decoding the stream."""
        token_ids = sorted(set(tokens))

        def read_shard(shard: WaveletMatrix, shard_start: int) -> dict:
            return {
                "token": np.int64(token_ids),
                "found": np.int64(list(map(shard.count, token_ids))),
            }

        counts_df = self._each_shard(read_shard, "token bigint, found bigint")
        return counts_df.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and ``position`` of every occurrence of a token."""

        def read_shard(shard: WaveletMatrix, shard_start: int) -> dict:
            positions = shard.occurrences(token)
            documents = shard.documents[
                np.searchsorted(shard.documents["end"], positions, "right")
            ]
            return {"doc_id": _ids_of(documents), "position": shard_start + positions}

        return self._each_shard(read_shard, "doc_id bigint, position bigint")

    def _each_shard(
        self,
        read_shard: Callable[[WaveletMatrix, int], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        ship_package(self.spark)
        folder = Location(self.spark, self.folder).absolute()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_file_system(folder)
            for batch in batches:
                for entry in batch.to_pylist():
                    with fs.open_input_file(f"{root}/{entry['file']}") as file:
                        yield pa.record_batch(
                            read_shard(WaveletMatrix(file), entry["start"])
                        )

        shards_df = self.manifest().filter(predicate)
        num_partitions = max(
            shards_df.count() // _SHARDS_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return shards_df.repartition(num_partitions).mapInArrow(read_partition, schema)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[pa.Table]:
    for batch in chunk_batches(batches, _ENCODE_CHUNK_BYTES):
        ids, offsets = encoder(tokenizer_path).encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        id_lists = pa.LargeListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )
        yield pa.table({"doc_id": batch["doc_id"], "ids": id_lists})


def _split_into_shards(
    tables: Iterable[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    """Regroup a task's documents into full shards followed by a final partial shard."""
    pending: list[pa.Table] = []
    for table in tables:
        table = pa.concat_tables([*pending, table])
        *full_slices, remainder = iter_chunk_slices(
            _document_lengths(table), shard_tokens
        )
        yield from (table[row_slice] for row_slice in full_slices)
        pending = [table[remainder]]
    yield from pending


def _document_lengths(documents: pa.Table) -> np.ndarray:
    return pc.list_value_length(documents["ids"]).to_numpy()


def _document_table(shard: pa.Table) -> np.ndarray:
    documents = np.empty(len(shard), DOCUMENT_DTYPE)
    documents["id"] = shard["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = shard["doc_id"].is_valid().to_numpy()
    documents["end"] = np.cumsum(_document_lengths(shard))
    return documents


def _ids_of(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["id"].copy(), mask=~documents["has_id"])


def _with_global_offsets(manifest_df: DataFrame) -> DataFrame:
    """Convert task-local shard offsets to global ones by adding the token count of earlier tasks."""
    totals_df = manifest_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    # The unpartitioned window is safe because there is only one row per task.
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    joined_df = manifest_df.join(
        totals_df.select("task", task_offset.alias("before")), "task"
    )
    start = (col("before") + col("start")).alias("start")
    return joined_df.select("file", start, "n_tokens", "n_documents")
