"""Arrow and NumPy helpers shared by Python tasks: chunking, tokenisation and rolling hashes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from ringledger.shipping import ship_package

# Bytes of text a task processes at a time. Intermediate arrays use a small multiple of this.
CHUNK_BYTES = 4 * 1024 * 1024

# Odd multipliers of the two independent rolling hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


def make_chunked_text_udf(
    spark: SparkSession,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
    limit: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to size-bounded chunks of whole, non-null texts."""
    ship_package(spark)

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_chunk_slices(
                pc.binary_length(texts).to_numpy(), limit
            ):
                yield func(texts[row_slice])

    return arrow_udf(apply_to_chunks, return_type)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most ``limit``. A larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, matching ``columns.extract_words``."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if not is_word.all():
        tokens = tokens.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, n)``."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, as_list(vocabulary.cast(pa.large_binary())))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int
) -> np.ndarray:
    """Return the Rabin-Karp hash of each range of ``values``: a polynomial in ``base``, mod 2**64.

    Vectorised over all ranges: each hash is a difference of prefix sums, rescaled to the start of
    its range. The cost is independent of range length.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * _powers(
        pow(base, -1, 2**64), len(values)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``data`` as an Arrow binary array, without copying it."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordCache:
    """Memoises an expensive function from words to bytes. The cache is cleared when full."""

    _BYTES_PER_ENTRY = 130

    def __init__(
        self, compute: Callable[[list], Iterable[bytes]], limit: int = 96 * 1024 * 1024
    ):
        self._compute, self._limit = compute, limit
        self._known: dict[str | bytes, bytes] = {}
        self._size = 0

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._size > self._limit:
            self._known, self._size = {}, 0
        words = as_list(distinct_words)
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        computed = self._compute([words[index] for index in miss_indices])
        for index, value in zip(miss_indices, computed, strict=True):
            self._known[words[index]] = values[index] = value
            self._size += self._BYTES_PER_ENTRY + len(words[index]) + len(value)
        return pa.array(values, pa.large_binary())
