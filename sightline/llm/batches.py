"""Vectorized text processing within a task: each batch of a few megabytes is tokenized as a single byte array."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.functions.arrow import to_numpy

SLICE_BYTES = 2 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Character classes. DIGIT and above are word characters, and LOWER includes uncased letters.
SPACE, MARK, DIGIT, LOWER, UPPER = range(5)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if char.isspace():
        return SPACE
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], MARK)
    )


_ASCII_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(256))


@dataclass(frozen=True)
class Tokens:
    """The dictionary-encoded tokens of a batch, in order. Token i is ``distinct[codes[i]]``.

    ``starts`` and ``ends`` are byte offsets. Text t has the token indices ``bounds[t]:bounds[t + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1


class TextBatch:
    """A batch of non-null texts. Text t is stored as UTF-8 in ``data[offsets[t]:offsets[t + 1]]``."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.large_string())
        _, offsets, data = self.texts.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.texts.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def classes(self) -> np.ndarray:
        """The character class of each byte. All bytes of a multibyte character share its class."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        class_lookup = np.array(
            [_classify_char(chr(code_point)) for code_point in distinct], np.uint8
        )
        classes[non_ascii] = np.repeat(
            class_lookup[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    @cached_property
    def character_starts(self) -> np.ndarray:
        """A boolean mask of the bytes that start a character."""
        return self.data & 0xC0 != 0x80

    def words(self) -> Tokens:
        """Tokenize into runs of letters and digits."""
        in_word = self.classes >= DIGIT
        return self.split(in_word != np.roll(in_word, 1), in_word)

    def words_and_marks(self) -> Tokens:
        """Tokenize into runs of letters and digits, plus one token for each other non-whitespace character."""
        in_word = self.classes >= DIGIT
        return self.split(
            self.character_starts & ~(in_word & np.roll(in_word, 1)),
            self.classes != SPACE,
        )

    def split(
        self, split_mask: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> Tokens:
        """Split between texts and before each byte in ``split_mask``. ``keep_mask`` filters tokens by first byte."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        tokens = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        if keep_mask is not None:
            keep_indices = np.flatnonzero(keep_mask[starts])
            tokens = tokens.take(keep_indices)
            starts = starts[keep_indices]
            ends = ends[keep_indices]
        encoded = tokens.dictionary_encode()
        codes = to_numpy(encoded.indices).astype(np.intp)
        return Tokens(
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
            codes,
            encoded.dictionary,
        )

    def code_point_offsets(self, row: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets in the text at index ``row``."""
        start = self.offsets[row]
        return np.searchsorted(
            np.flatnonzero(self.character_starts[start : self.offsets[row + 1]]),
            byte_offsets - start,
        )


class WorkerSingleton:
    """An object built once per Python worker from broadcast plain data and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
            del cache["arguments"]
        return cache["built"]


def map_texts(
    df: DataFrame, kernel: Callable[[TextBatch], Sequence[Any]], output_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each batch of texts, replacing ``text`` with the columns declared in ``output_ddl``."""
    use_small_batches(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = batch.drop_columns("text")
            for field, values in zip(
                arrow_schema, kernel(TextBatch(batch["text"])), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        apply_kernel, StructType([*df.drop("text").schema, *output_schema])
    )


def score_text(text: Column, kernel: Callable[[TextBatch], np.ndarray]) -> Column:
    """Return a column with the score ``kernel`` computes for each text. Only ``text`` is serialized to Python."""
    use_small_batches(SparkSession.active())

    def compute_scores(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate([kernel(TextBatch(batch["text"])) for batch in batches]),
            pa.float64(),
        )

    return arrow_udf(compute_scores, "double")(text)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a limit.

    A default-sized batch is buffered several times off-heap, where executor memory is most limited.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` size exceeds ``SLICE_BYTES`` by at most one text."""
    for batch in batches:
        sizes = to_numpy(pc.binary_length(batch["text"]))
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between consecutive ``bounds``. Empty segments sum to zero."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])
