"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from martwright.functions.columns import ColumnOrName, as_column
from martwright.session import apply_defaults

# Pre-tokenization pattern of the 50k vocabularies: contractions, words, numbers, punctuation and
# whitespace. Merges never cross these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No piece contains whitespace after non-whitespace, or punctuation after a letter or digit, and no
# lookahead crosses such a boundary. Splitting a text there does not change its pre-tokenization.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[0-9A-Za-z一-龥](?=[!-/:-@、。，])")
CHUNK_CHARS = 2**15


class ByteBpe:
    """A BPE tokenizer as column functions. Each task builds its encoder once from the ranks."""

    def __init__(
        self, spark: SparkSession, rank_file: str, chunk_chars: int = CHUNK_CHARS
    ):
        """Load and broadcast ``rank_file``, which has a base64 token and its rank on each line."""
        apply_defaults(spark)
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(f"{rank_file} lacks a token for some single byte")
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._chunk_chars = chunk_chars

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        There are no special tokens. Invalid UTF-8 bytes are read as replacement characters.
        """
        ranks = self._ranks
        chunk_chars = self._chunk_chars

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Codec(ranks.value, chunk_chars).encode, batches)

        return encode(as_column(text).cast("binary"))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. Null input yields null.

        An out-of-vocabulary id raises an error.
        """
        ranks = self._ranks
        chunk_chars = self._chunk_chars

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Codec(ranks.value, chunk_chars).decode, batches)

        return decode(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's token ``ids`` and their ``decoded`` bytes.

        Encoding and decoding in a single UDF uses one Python worker instead of two.
        """
        ranks = self._ranks
        chunk_chars = self._chunk_chars

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(ranks.value, chunk_chars)
            for ids in map(codec.encode, batches):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(as_column(text).cast("binary"))


def split_at_safe_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``chunk_size`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_size - 1)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class _Codec:
    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._text_ids, texts.to_pylist())), pa.list_(pa.int32())
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        rows = ids.to_numpy(zero_copy_only=False)
        to_bytes = self._splitting.decode_bytes
        decoded = [None if row is None else to_bytes(row.tolist()) for row in rows]
        return pa.array(decoded, pa.binary())

    def _text_ids(self, utf8: bytes | None) -> np.ndarray:
        chunks = split_at_safe_boundaries(
            (utf8 or b"").decode(errors="replace"), self._chunk_chars
        )
        ids = [np.array(self._chunk_ids(chunk), np.int32) for chunk in chunks]
        return np.concatenate(ids) if ids else np.zeros(0, np.int32)

    def _chunk_ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._splitting.encode_ordinary(chunk)
        # Pre-tokenize in Python: a very long piece would overflow tiktoken's regex stack.
        self._unsplit = self._unsplit or _build_encoding(self._ranks, r"(?s).+")
        pieces = regex.findall(SPLIT_PATTERN, chunk)
        return [
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        ]
