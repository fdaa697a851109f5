"""Token shard file format: a wavelet matrix stored in independently compressed blocks.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Bit plane 0 holds the most significant
bit of every token id. The ids are then stably sorted by that bit, plane 1 holds their next bit, and
so on. A directory of cumulative set-bit counts per block supports rank and select on each plane, so
a lookup decompresses only the blocks it needs. All numbers are little-endian:

    header       magic bytes, token count, plane count, document count, bits per block
    documents    per document: id, has-id flag and token end offset
    ranks        per plane: number of set bits before each block, followed by the total
    offsets      start offset of each compressed block, followed by the end offset of the last
    blocks       Zstandard frames with checksums, ordered by plane
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike

from ringledger.llm.batches import lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
BLOCK_BITS = 1 << 17

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sqqqq")
_INT64_DTYPE = np.dtype("<i8")


def encode_shard(
    ids: np.ndarray, documents: np.ndarray, block_bits: int = BLOCK_BITS
) -> bytes:
    """Serialize token ids and an array of ``DOCUMENT_DTYPE`` records to the shard format."""
    max_id = int(ids.max(initial=1))
    ids = ids.astype(np.min_scalar_type(max_id))
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    ranks, frames = [], []
    for shift in reversed(range(max_id.bit_length())):
        zero_bit_ids, one_bit_ids = [], []
        for start in range(0, len(ids), block_bits):
            block = ids[start : start + block_bits]
            bits = (block & (1 << shift)) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zero_bit_ids.append(block.compress(~bits))
            one_bit_ids.append(block.compress(bits))
        ranks.append(lengths_to_offsets([len(chunk) for chunk in one_bit_ids]))
        ids = np.concatenate([ids[:0], *zero_bit_ids, *one_bit_ids])
    header = _HEADER.pack(_MAGIC, len(ids), len(ranks), len(documents), block_bits)
    directory = np.concatenate(
        [*ranks, lengths_to_offsets([len(frame) for frame in frames])]
    )
    return b"".join(
        [header, documents.tobytes(), directory.astype(_INT64_DTYPE).tobytes(), *frames]
    )


class WaveletMatrix:
    """Reader for an open shard file, supporting random access, counts and occurrence lookups."""

    def __init__(self, file: pa.NativeFile):
        header = file.read(_HEADER.size)
        if not header.startswith(_MAGIC):
            raise ValueError("not a token shard")
        _, self.length, self._planes, num_documents, self._block_bits = _HEADER.unpack(
            header
        )
        self._blocks = -(-self.length // self._block_bits)

        def read_array(dtype: np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)

        self.documents = read_array(DOCUMENT_DTYPE, num_documents)
        self._ones = read_array(
            _INT64_DTYPE, self._planes * (self._blocks + 1)
        ).reshape(self._planes, -1)
        self._zeros = self.length - self._ones[:, -1]
        self._offsets = (
            read_array(_INT64_DTYPE, self._planes * self._blocks + 1) + file.tell()
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def access(self, positions: ArrayLike) -> np.ndarray:
        """Return the token ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError("position outside the shard")
        ids = np.zeros(len(positions), np.uint32)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            is_one = next_ranks > ranks
            ids = ids * 2 + is_one
            positions = np.where(is_one, self._zeros[plane] + ranks, positions - ranks)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count a token's occurrences in ``[start, stop)`` using two rank queries per plane."""
        low, high = self._descend(token, start, stop)
        return high - low

    def occurrences(
        self, token: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a token's positions in ``[start, stop)`` in ascending order."""
        positions = np.arange(*self._descend(token, start, stop))
        for plane in reversed(range(self._planes)):
            is_one = self._bit_of(token, plane)
            positions = self._select(
                plane, is_one, positions - is_one * self._zeros[plane]
            )
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each plane's sort, last to first."""
        ids = np.zeros(self.length, np.min_scalar_type(2**self._planes - 1))
        for shift, plane in enumerate(reversed(range(self._planes))):
            zero_bit_ids, one_bit_ids = np.split(ids, [self._zeros[plane]])
            one_bit_ids |= 1 << shift
            ids = np.empty_like(ids)
            for block, rank in enumerate(self._ones[plane, :-1]):
                bits = self._bits(plane, block)
                start = block * self._block_bits
                for mask, source in (
                    (~bits, zero_bit_ids[start - rank :]),
                    (bits, one_bit_ids[rank:]),
                ):
                    indices = np.flatnonzero(mask)
                    ids[start:][indices] = source[: len(indices)]
        return ids.astype(np.uint32)

    def _descend(self, token: int, start: int, stop: int | None) -> tuple[int, int]:
        """Map a token's occurrences in ``[start, stop)`` to their range after the last plane."""
        bounds = np.clip([start, self.length if stop is None else stop], 0, self.length)
        if not 0 <= token < 2 ** self._planes or bounds[0] >= bounds[1]:
            return 0, 0
        for plane in range(self._planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks
                if self._bit_of(token, plane)
                else bounds - ranks
            )
        return int(bounds[0]), int(bounds[1])

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, self._block_bits)
        ranks = self._ones[plane, blocks]
        for block, indices in _group_indices_by_block(blocks):
            if block < self._blocks:
                ranks[indices] += np.flatnonzero(self._bits(plane, block)).searchsorted(
                    bit_offsets[indices]
                )
        return ranks

    def _select(self, plane: int, is_one: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the ones (or zeros, if not ``is_one``) with the given ranks."""
        ones = self._ones[plane, :-1]
        block_ranks = (
            ones if is_one else np.arange(self._blocks) * self._block_bits - ones
        )
        positions = np.empty_like(ranks)
        for block, indices in _group_indices_by_block(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            bit_offsets = np.flatnonzero(self._bits(plane, block) == is_one)
            positions[indices] = (
                block * self._block_bits
                + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, stop = self._offsets[plane * self._blocks + block :][:2].tolist()
        packed = self._decompressor.decompress(self._file.read_at(stop - start, start))
        num_bits = min(self._block_bits, self.length - block * self._block_bits)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=num_bits).view(bool)

    def _bit_of(self, token: int, plane: int) -> bool:
        return bool(token >> (self._planes - 1 - plane) & 1)


def _group_indices_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct block number with the indices at which it occurs in ``blocks``."""
    order = np.argsort(blocks, kind="stable")
    unique_blocks, starts = np.unique(blocks[order], return_index=True)
    return zip(unique_blocks.tolist(), np.split(order, starts[1:]))
