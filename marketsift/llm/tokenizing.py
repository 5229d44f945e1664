"""Tokenize text using a tokenizer file from the ``tokenizers`` library.

Each document's token IDs are packed into one binary value of little-endian unsigned 32-bit integers.
"""

import os
import string
import uuid
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, length
from tokenizers import Tokenizer

from marketsift.llm.frames import text_or_empty
from marketsift.llm.tasks import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    chunk_ranges,
    distribute_library,
)

ID_TYPE = np.dtype("<u4")

# Several times the file size of a tokenizer with a 250k-token vocabulary.
MAX_TOKENIZER_BYTES = 128 << 20

_CHUNK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 64
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# The character that represents a space in byte-level vocabularies.
_SPACE_MARKER = "Ġ"

# UTF-8 lead bytes that cannot start a whitespace character. The excluded bytes start control characters
# or Unicode ranges that contain whitespace.
_IS_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])

# Synthetic text covering every boundary type. If per-word encoding changes its tokens, fall back to full-text encoding.
_PROBE_TEXT = "One of the  two, it's said.\nThree,four.five...\n\nSix: \n 7.5 (été)\r\nU.S. \t x-ray!?\n\n\ny \xa0z 中 文.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """Tokenizer configuration: a file ``path`` on the submitting machine and the end-of-document token ID.

    Words repeat heavily in a corpus, so each worker caches token IDs per word. This requires a tokenizer
    whose tokens never cross word boundaries, which is checked against a probe text. Set ``by_word=False``
    to force full-text encoding. Special tokens appearing literally in the text are mapped to their
    token IDs unless ``specials_as_text`` is set.
    """

    path: str
    end_id: int = 0
    by_word: bool = True
    specials_as_text: bool = False
    # Workers are reused across jobs. A unique cache key avoids stale entries from an earlier file at the same path.
    _identity: str = field(default_factory=lambda: uuid.uuid4().hex, repr=False)
    _shipped: Broadcast | None = field(default=None, repr=False, compare=False)

    def shipped(self, spark: SparkSession) -> "Encoding":
        """Broadcast the tokenizer file and return a copy of this encoding for use on executors."""
        if os.path.getsize(self.path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{self.path} is too large for a tokenizer file")
        return replace(self, _shipped=spark.sparkContext.broadcast(self.definition()))

    def definition(self) -> str:
        """Return the tokenizer JSON, from the broadcast variable if available."""
        return (
            self._shipped.value
            if self._shipped
            else Path(self.path).read_text(encoding="utf-8")
        )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_reserved: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur between texts, before a word's leading space, around its leading newline, and before trailing
    punctuation. Never split before a reserved byte: a special token's first byte or any punctuation within it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        (_IS_NON_WHITESPACE & ~is_reserved)[data[separators + 1]]
        & ~is_boundary[separators + 1]
    ]
    before_punct = np.flatnonzero((_IS_PUNCTUATION & ~is_reserved)[data[1:]])
    for positions in (
        separators,
        separators[data[separators] == ord("\n")] + 1,
        before_punct[_IS_LETTER[data[before_punct]]] + 1,
    ):
        is_boundary[positions] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    def __init__(self, encoding: Encoding):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = self._tokenizer = Tokenizer.from_str(encoding.definition())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = encoding.specials_as_text
        self._end_id = encoding.end_id
        self._known = _WORD_IDS_SCHEMA.empty_table()

        special_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        reserved = [
            byte
            for token in special_tokens
            for i, byte in enumerate(token)
            if not i or _IS_PUNCTUATION[byte]
        ]
        self._is_reserved = np.isin(np.arange(256), reserved)
        self._word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        boundary_ids = [
            token_id
            for token, token_id in vocab.items()
            if (self._word_end or _SPACE_MARKER) in token
        ]
        self._is_word_edge = np.isin(np.arange(max(vocab.values()) + 1), boundary_ids)

        probe = pa.array(
            [_PROBE_TEXT.encode(), b" and ".join([b"", *special_tokens, b""])]
        )
        self._cuts_words = encoding.by_word and np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text and append the end-of-document token."""
        data, offsets = (
            self._by_word(texts) if self._cuts_words else self._by_text(texts)
        )
        ids = np.insert(
            data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, self._end_id
        )
        return unflatten_bytes(
            ids, offsets + ID_TYPE.itemsize * np.arange(len(offsets))
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _ids_one_by_one(self, texts: list[bytes]) -> list[bytes]:
        return [np.array(self._ids(text), ID_TYPE).tobytes() for text in texts]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """Encode space-prefixed alphabetic words together to halve the cost, then split at word-boundary tokens."""
        texts = (
            b"".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), ID_TYPE)
        boundaries = np.flatnonzero(self._is_word_edge[ids])
        if len(boundaries) != len(words):
            return self._ids_one_by_one(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(ids))
        )
        packed = ids.tobytes()
        return [
            packed[start:stop]
            for start, stop in pairwise((offsets * ID_TYPE.itemsize).tolist())
        ]

    def _learn(self, words: pa.Array) -> pa.Table:
        batchable, others = [], []
        for word in words.to_numpy(zero_copy_only=False):
            (
                batchable
                if word[:1] == b" " and word[1:].decode(errors="replace").isalpha()
                else others
            ).append(word)
        encoded = pa.table(
            [
                batchable + others,
                self._ids_of_words(batchable) + self._ids_one_by_one(others),
            ],
            schema=_WORD_IDS_SCHEMA,
        )
        # Evict the newest entries when the cache is full, since words first seen late tend to be the rarest.
        retained = (
            self._known
            if len(self._known) < _MAX_CACHED_WORDS
            else self._known[: 2 * _MAX_CACHED_WORDS // 3]
        )
        # Don't cache long strings: they rarely repeat, and text without spaces would exhaust memory.
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        self._known = pa.concat_tables(
            [
                (
                    retained.combine_chunks()
                    if retained["word"].num_chunks > 64
                    else retained
                ),
                cacheable,
            ]
        )
        return encoded

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(
            pa.array(self._ids_one_by_one(texts.to_pylist()), pa.large_binary())
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets, self._is_reserved)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        distinct = words.dictionary
        cached = self._known.filter(pc.is_in(self._known["word"], distinct))
        lookup = pa.concat_tables(
            [
                cached,
                self._learn(
                    distinct.filter(pc.invert(pc.is_in(distinct, cached["word"])))
                ),
            ]
        )
        indices = pc.index_in(distinct, lookup["word"]).take(words.indices)
        ids, id_offsets = flatten_bytes(lookup["ids"].combine_chunks().take(indices))
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` in the schema expected by ``encode_batches``."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def encode_batches(batches: Batches, encoding: Encoding) -> Batches:
    """Encode batches from ``select_texts`` as ``(doc_id, ids)``, a few megabytes at a time, preserving row order."""
    for batch in batches:
        for start, stop in chunk_ranges(flatten_bytes(batch["text"])[1], _CHUNK_BYTES):
            ids = _get_encoder(encoding).encode(batch["text"][start:stop])
            yield pa.record_batch({"doc_id": batch["doc_id"][start:stop], "ids": ids})
    # Release memory for other workers, since this one may stay idle for a long time.
    pa.default_memory_pool().release_unused()


def tokenize(docs: DataFrame, encoding: Encoding) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, without truncation and adding only the end-of-document token.

    Null or empty text yields only that token. Null and duplicate document IDs are kept; other columns are dropped.
    """
    distribute_library(docs.sparkSession)
    encode = partial(encode_batches, encoding=encoding.shipped(docs.sparkSession))
    return select_texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def count_tokens(ids_col: str = "ids") -> Column:
    """Count the token IDs in each value of a packed binary column."""
    return floor(length(ids_col) / ID_TYPE.itemsize)
