"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

Each text is split into pre-tokens. Those that exactly match a vocabulary entry are looked up with a
minimal perfect hash; the rest are merged from their bytes, lowest rank first, using a heap over a
linked list.

Token ids are packed as little-endian unsigned 32-bit integers, which training data loaders can read
directly and Spark transfers much faster than arrays. Use `unpack_token_ids` to unpack them.
"""

import base64
import heapq
import itertools
import struct
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow import folders
from depotflow.llm.frames import add_text_fields, sliced_udf
from depotflow.llm.perfect_hash import PerfectHash

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 2**20
_ID = np.dtype("<u4")
_MEMO_BYTES = 2**26
_MEMO_ENTRY_BYTES = 150


class Tokenizer:
    """A byte-level BPE tokenizer over a vocabulary of ranked byte strings.

    The vocabulary size is capped because it is serialized with every task.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        ids = set(ranks.values())
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_VOCABULARY:
            raise ValueError(
                f"ranks must be distinct and between 0 and {MAX_VOCABULARY - 1}"
            )
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        self._token_in_slot = np.array(tokens, object)[
            np.argsort(self._hash.slots(tokens))
        ]
        self._id_in_slot = np.array(
            [_pack_ids([ranks[t]]) for t in self._token_in_slot], object
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._token_of_id = pa.array(
            map(token_by_rank.get, range(max(ids) + 1)), pa.binary()
        )
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a tokenizer from a rank file with one base64-encoded token and its rank per line."""
        lines = map(str.split, folders.read_text(spark, path).strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids of each text. Recently seen pre-tokens are cached."""
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pretokenized = [self._pattern.findall(text, concurrent=False) for text in texts]
        uncached = list(
            set(itertools.chain.from_iterable(pretokenized)).difference(self._memo)
        )
        packed_ids = self._resolve([pretoken.encode() for pretoken in uncached])
        self._memo.update(zip(uncached, packed_ids))
        self._memo_bytes += _MEMO_ENTRY_BYTES * len(uncached) + sum(
            map(len, packed_ids)
        )
        return [
            b"".join(map(self._memo.__getitem__, pretokens))
            for pretokens in pretokenized
        ]

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to bytes, or to null if it contains an unknown id."""
        ids = _unpack_ids(packed)
        in_range_ids = pc.if_else(
            pc.less(ids.values, len(self._token_of_id)), ids.values, None
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._token_of_id.take(in_range_ids)
        )
        return pc.binary_join(tokens, b"")

    def _resolve(self, pretokens: list[bytes]) -> np.ndarray:
        slots = self._hash.slots(pretokens)
        packed_ids = self._id_in_slot[slots]
        for miss_index in np.flatnonzero(
            self._token_in_slot[slots] != np.array(pretokens, object)
        ).tolist():
            packed_ids[miss_index] = _pack_ids(self._merge(pretokens[miss_index]))
        return packed_ids

    def _merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges in O(n log n), lowest rank first and leftmost first on ties.

        Each segment is identified by its start offset. `next_start` and `prev_start` form a doubly
        linked list of the remaining segments, and `next_start` is 0 for a segment that was merged
        into its predecessor. Each heap entry is a single integer, rank * size + start, to keep
        memory usage low for multi-megabyte pre-tokens.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        next_start = array("i", range(1, size + 2))
        prev_start = array("i", range(-1, size))
        heap = [
            rank * size + start
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            middle = next_start[start]
            end = next_start[middle]
            if not 0 < middle < size or get_rank(pretoken[start:end]) != rank:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heapq.heappush(heap, rank * size + prev_start[start])
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_start[end]])) is not None
            ):
                heapq.heappush(heap, rank * size + start)
        return [
            get_rank(pretoken[start:end])
            for start, end in enumerate(next_start[:size])
            if end
        ]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full `text` column, adding `tokens` (packed ids) and `n_tokens`.

    Special tokens are not recognized and are encoded as ordinary text. A null or empty text has no
    tokens. Memory usage scales with the longest text. Rows are encoded independently, so duplicates
    are preserved. Other columns are preserved unless an added column has the same name.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        tokens = pa.array(tokenizer.encode(texts.to_pylist()), pa.binary())
        token_counts = pc.divide(pc.binary_length(tokens), _ID.itemsize).cast(
            pa.int64()
        )
        return pa.StructArray.from_arrays(
            [tokens, token_counts], ["tokens", "n_tokens"]
        )

    return add_text_fields(docs, encode_batch, "tokens binary, n_tokens long")


def decode_tokens(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the packed `tokens` column, adding or replacing `decoded`.

    The result is binary because a truncated sequence may end mid-character. Null tokens decode to
    empty bytes, and sequences containing an unknown id decode to null.
    """
    return encoded_df.withColumn(
        "decoded", sliced_udf(tokenizer.decode, "binary")(_whole("tokens"))
    )


def unpack_token_ids(tokens: Column | str) -> Column:
    """Unpack token ids into an array of longs. Null input gives an empty array."""
    return sliced_udf(_unpack_ids, "array<long>")(_whole(tokens))


def _whole(tokens: Column | str) -> Column:
    return F.coalesce(tokens, F.lit(b""))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    id_arrays = [np.frombuffer(buffer, _ID) for buffer in packed.to_pylist()]
    offsets = np.cumsum([0, *map(len, id_arrays)])
    return pa.ListArray.from_arrays(offsets, np.concatenate(id_arrays, dtype=np.int64))
