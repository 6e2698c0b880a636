"""Scan batches of texts as arrays of code points.

Exploding a corpus into one Spark row per word or character would greatly inflate its size.
Operators instead reduce each text to a summary, such as a sketch or a few counts, inside the task
that reads it. Task memory scales with the longest text, not with the total input size.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankgauge.llm.arrays import lengths_to_bounds, hash_spans

SPACE, NEWLINE = ord(" "), ord("\n")

# Small enough that a chunk's intermediate arrays fit in the CPU cache.
_BYTES_PER_CHUNK = 200_000
_LARGE_BLOCK = 30_000_000
_IDEOGRAPHS = range(0x2E80, 0xA000)


def _normalize_char(character: str) -> str:
    if unicodedata.category(character)[0] in "LMN":
        return character.lower()[0]
    return "\n" if character == "\n" else " "


# XOR mask per code point. Higher planes hold ideographs, which clip to the last entry (a no-op).
_NORMALIZATION_XOR_TABLE = np.array(
    [code ^ ord(_normalize_char(chr(code))) for code in range(0x20001)], np.uint32
)


class Texts(NamedTuple):
    """Concatenated, newline-terminated texts: text i spans ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> "Texts":
        codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_bounds([len(string) + 1 for string in strings]))

    @property
    def rows(self) -> np.ndarray:
        return np.arange(len(self.bounds) - 1)

    def plain(self) -> "Texts":
        """Lowercase and replace non-alphanumerics with spaces, preserving newlines and offsets."""
        return Texts(
            self.codes ^ _NORMALIZATION_XOR_TABLE.take(self.codes, mode="clip"),
            self.bounds,
        )

    def words(self) -> "Words":
        """Tokenize the normalized texts into words.

        Each ideograph or kana is its own token, as those scripts do not delimit words with spaces.
        """
        normalized = self.plain()
        is_word_char = normalized.codes > SPACE
        is_cjk = (normalized.codes >= _IDEOGRAPHS.start) & (
            normalized.codes < _IDEOGRAPHS.stop
        )
        return normalized.runs(is_word_char, is_word_char & ~is_cjk)

    def runs(self, is_word_char: np.ndarray, can_merge: np.ndarray) -> "Words":
        """Group word characters into tokens, merging adjacent ones if both have ``can_merge``."""
        is_boundary = np.ones(len(can_merge) + 1, bool)
        is_boundary[1:-1] = ~(can_merge[1:] & can_merge[:-1])
        starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
        hashes = hash_spans(
            self.codes.compress(is_word_char), lengths_to_bounds(ends - starts)
        )
        return Words(hashes, np.searchsorted(starts, self.bounds), starts, ends)

    def line_bounds(self) -> np.ndarray:
        """Return the start offset of every line in all texts, plus the end offset of the last."""
        return np.concatenate([[0], np.flatnonzero(self.codes == NEWLINE) + 1])


class Words(NamedTuple):
    """Tokenized ``Texts``: text i contains words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


Kernel = Callable[[Texts], Sequence[np.ndarray | pa.Array]]


def decode_strings(strings: pa.Array) -> Iterator[str]:
    """Yield each decoded string. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    for value in strings.cast(pa.large_binary()):
        yield (value.as_py() or b"").decode(errors="replace")


def iter_text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield consecutive batch slices with their ``text`` as ``Texts``, treating null as empty."""
    # Freeing a large block makes the C allocator retain memory between chunks instead of
    # returning it to the OS, which cuts the runtime by a third.
    np.empty(_LARGE_BLOCK, np.uint8)
    strings = batch.column("text").fill_null("")
    chunk_ids = (
        lengths_to_bounds(pc.binary_length(strings).to_numpy() + 1)[:-1]
        // _BYTES_PER_CHUNK
    )
    chunk_bounds = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    for start, end in zip(chunk_bounds[:-1], chunk_bounds[1:], strict=True):
        yield batch[start:end], Texts.of(list(decode_strings(strings[start:end])))


def scan_texts(df: DataFrame, kernel: Kernel, kernel_schema: str) -> DataFrame:
    """Replace the ``text`` column with the kernel's output columns, without a shuffle.

    The kernel returns the index of the source text for each output row, followed by the columns
    declared in the ``kernel_schema`` DDL string.
    """
    output_schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(kernel_schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in iter_text_chunks(batch):
                row_indices, *kernel_cols = kernel(texts)
                passthrough_cols = [
                    col.take(row_indices) for col in chunk.drop_columns("text").columns
                ]
                yield pa.record_batch(
                    [*passthrough_cols, *kernel_cols], schema=arrow_schema
                )

    return df.withColumn("text", df["text"].cast("string")).mapInArrow(
        scan_partition, output_schema
    )
