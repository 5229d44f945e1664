"""Word-level and document-level language identification with a conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and a lexicon entry. The learned transition weights
penalize language switches, so an ambiguous word takes the label of its neighbours while a foreign sentence is
still detected. Only document-level labels exist, so code-switched training text is synthesized from them.

The model is fitted on a bounded sample drawn by Spark. Inference is a single scan without a shuffle.
"""

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    posexplode_outer,
    regexp_instr,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from marketsift.functions import let
from marketsift.llm.chain_crf import Features, CrfTrainer, label_marginals
from marketsift.llm.frames import (
    restore,
    isolate_input_columns,
    words_with_whitespace,
    spread,
    concat_range,
    text_or_empty,
)
from marketsift.llm.tasks import (
    change_mask,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    distribute_library,
    chunk_texts,
)
from marketsift.sources.files import create_file
from marketsift.workspace import stage_as_table

UNDETERMINED = "und"

RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, length: bigint, lang: string>>>"

# Maximum n-gram length in characters. N-grams that include a word boundary act as affix features.
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Minimum document frequency of a lexicon word in the sample, and the thresholds that bucket its top language's share.
_MIN_LEXICON_TEXTS = 3
_LEXICON_SHARES = (0.5, 0.75, 0.95)

# Segments concatenated into each training chain, and the maximum number of words per segment.
_CHAIN_PIECES = 3
_PIECE_WORDS = 24
_BATCH_CHAINS = 64

# Inference chunk size, measured as text bytes times the number of languages.
_CHUNK_CELLS = 16 << 20
_SCORING_BATCH_WORDS = 1 << 13


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample has at most ``texts_per_language`` excerpts of ``excerpt_chars`` characters for each of at most
    ``max_languages`` languages. Training runs ``steps_per_language`` batches of synthetic chains per language.
    """

    texts_per_language: int = 1000
    excerpt_chars: int = 400
    max_languages: int = 256
    steps_per_language: int = 30
    rate: float = 0.1
    transition_rate: float = 0.5
    penalty: float = 0.01
    seed: int = 42


# --- Features


class Spellings(NamedTuple):
    """Distinct words, lower-cased, stripped of ASCII punctuation and digits, and padded with a space on each side."""

    characters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        """Normalize the words and encode them as code points."""
        data, _ = flatten_bytes(
            pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
        )
        data = data[
            (data >= 0x80)
            | (data == ord(" "))
            | ((data >= ord("a")) & (data <= ord("z")))
        ]
        characters = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return cls(
            characters,
            np.append(np.flatnonzero(characters == ord(" "))[::2], len(characters)),
        )

    def letters(self) -> np.ndarray:
        """Count the letters in each word."""
        return np.diff(
            sizes_to_offsets(np.char.isalpha(self.characters.view("U1")))[self.offsets]
        )

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        positions = concat_ranges(
            np.zeros(len(self.offsets) - 1, np.int64), np.diff(self.offsets)
        ).astype(np.uint64)
        mixed = (self.characters + (positions << np.uint64(21))) * _HASH_MULTIPLIER
        return np.add.reduceat(
            (mixed ^ (mixed >> np.uint64(29))) * _HASH_MULTIPLIER, self.offsets[:-1]
        )


class Lexicon(NamedTuple):
    """Sorted hash ``keys`` of known words and their entry IDs. ID 0 is reserved for out-of-vocabulary words."""

    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def gather(
        cls,
        keys: np.ndarray,
        text_ids: np.ndarray,
        labels: np.ndarray,
        num_languages: int,
    ) -> "Lexicon":
        """Build a lexicon mapping each common word to its most frequent language and that language's share bucket."""
        unique_keys, word_ids = np.unique(keys, return_inverse=True)
        _, first_indices = np.unique(
            word_ids * (text_ids.max() + 1) + text_ids, return_index=True
        )
        counts = np.zeros((len(unique_keys), num_languages), np.float32)
        np.add.at(counts, (word_ids[first_indices], labels[first_indices]), 1)
        is_common = counts.sum(axis=1) >= _MIN_LEXICON_TEXTS
        rates = counts[is_common] / counts.sum(axis=0)
        share_buckets = np.searchsorted(
            _LEXICON_SHARES, rates.max(axis=1) / rates.sum(axis=1)
        )
        return cls(
            unique_keys[is_common],
            1 + share_buckets * num_languages + rates.argmax(axis=1),
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry ID for each word hash, or 0 if it is unknown."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            np.append(self.keys, np.uint64(0))[indices] == keys,
            np.append(self.entries, 0)[indices],
            0,
        )


def word_features(spellings: Spellings, lexicon: Lexicon) -> Features:
    """Extract each word's hashed n-grams and affixes, its lexicon entry and, for known words, its whole-word hash."""
    characters, offsets = spellings
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(characters)
    )
    feature_ids = np.empty((len(characters), _MAX_NGRAM_LENGTH), np.int32)
    hashes = np.zeros(len(characters), np.uint64)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(characters, -shift)) * _HASH_MULTIPLIER
        feature_ids[:, shift] = hashes >> np.uint64(64 - _HASH_BITS)

    # The two padding unigrams carry no information, so reuse their slots for the lexicon features.
    keys = spellings.keys()
    entries = lexicon.look_up(keys)
    feature_ids[offsets[:-1], 0] = (1 << _HASH_BITS) + entries
    feature_ids[offsets[1:] - 1, 0] = np.where(
        entries > 0, keys >> np.uint64(64 - _HASH_BITS), 1 << _HASH_BITS
    )
    in_word = np.arange(_MAX_NGRAM_LENGTH) < remaining_chars[:, None]
    return Features(
        feature_ids[in_word],
        sizes_to_offsets(np.minimum(remaining_chars, _MAX_NGRAM_LENGTH))[offsets],
    )


class Chains(NamedTuple):
    """Per-text sequences of words containing a letter, with each word's index in ``distinct`` and text position."""

    distinct: pa.Array
    words: np.ndarray
    letters: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chains":
        """Tokenize the texts and build one chain per text."""
        all_words, offsets = split_words(texts)
        encoded = all_words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        letter_counts = Spellings.of(encoded.dictionary).letters()[word_ids]
        valid_indices = np.flatnonzero(letter_counts)
        chain_offsets = np.searchsorted(valid_indices, offsets)
        positions = valid_indices - np.repeat(offsets[:-1], np.diff(chain_offsets))
        return cls(
            encoded.dictionary,
            word_ids[valid_indices],
            letter_counts[valid_indices],
            positions,
            chain_offsets,
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


# --- Model


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF model. Uses about one megabyte per language, regardless of corpus size."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        languages: pa.Array,
        config: TrainingConfig = TrainingConfig(),
    ) -> "LanguageTagger":
        """Fit a tagger on monolingual texts. Languages are weighted equally, regardless of their text counts."""
        chains = Chains.of(texts)
        valid_ids = np.flatnonzero(np.diff(chains.offsets))
        if not len(valid_ids):
            empty_lexicon = Lexicon(np.empty(0, np.uint64), np.empty(0, np.int64))
            return cls(
                [],
                empty_lexicon,
                np.zeros(((1 << _HASH_BITS) + 1, 1), np.float32),
                np.zeros((1, 1), np.float32),
            )
        classes, text_labels = np.unique(
            languages.take(valid_ids).to_numpy(zero_copy_only=False),
            return_inverse=True,
        )
        labels = np.repeat(text_labels, np.diff(chains.offsets)[valid_ids])
        spellings = Spellings.of(chains.distinct)
        lexicon = Lexicon.gather(
            spellings.keys()[chains.words], chains.texts(), labels, len(classes)
        )
        features = word_features(spellings, lexicon)

        num_features = (1 << _HASH_BITS) + 1 + (len(_LEXICON_SHARES) + 1) * len(classes)
        trainer = CrfTrainer(
            num_features,
            len(classes),
            config.rate,
            config.transition_rate,
            config.penalty,
        )
        rng = np.random.default_rng(config.seed)
        ids_by_lang = valid_ids[np.argsort(text_labels, kind="stable")]
        bounds = sizes_to_offsets(np.bincount(text_labels))
        for _ in range(config.steps_per_language * len(classes)):
            sampled_langs = rng.integers(
                len(classes), size=_BATCH_CHAINS * _CHAIN_PIECES
            )
            text_ids = ids_by_lang[
                rng.integers(bounds[sampled_langs], bounds[sampled_langs + 1])
            ]
            start = chains.offsets[text_ids]
            stop = chains.offsets[text_ids + 1]
            sizes = np.minimum(
                rng.integers(1, _PIECE_WORDS + 1, len(text_ids)), stop - start
            )
            indices = concat_ranges(rng.integers(start, stop - sizes + 1), sizes)
            trainer.step(
                features.take(chains.words[indices]),
                sizes_to_offsets(sizes)[::_CHAIN_PIECES],
                labels[indices],
            )
        return cls(classes.tolist(), lexicon, trainer.weights, trainer.transitions)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger as plain NumPy arrays to a new file on any Spark-supported file system."""
        buffer = io.BytesIO()
        arrays = {"weights": self.weights, "transitions": self.transitions}
        np.savez_compressed(
            buffer,
            languages=np.array(self.languages, str),
            **self.lexicon._asdict(),
            **arrays,
        )
        create_file(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageTagger":
        """Load the tagger saved at ``path``. Its predictions are identical to those of the original."""
        with np.load(
            io.BytesIO(spark.read.load(path, "binaryFile").first().content)
        ) as saved:
            lexicon = Lexicon(*(saved[name] for name in Lexicon._fields))
            return cls(
                saved["languages"].tolist(),
                lexicon,
                saved["weights"],
                saved["transitions"],
            )

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, score and spans as a ``RESULT_SCHEMA`` struct."""
        chains = Chains.of(texts)
        classes = pa.array([*self.languages, UNDETERMINED])
        emissions = np.empty((len(chains.distinct), len(self.transitions)), np.float32)
        for start in range(0, len(emissions), _SCORING_BATCH_WORDS):
            spellings = Spellings.of(
                chains.distinct[start : start + _SCORING_BATCH_WORDS]
            )
            emissions[start : start + _SCORING_BATCH_WORDS] = word_features(
                spellings, self.lexicon
            ).scores(self.weights)
        marginals = label_marginals(
            emissions[chains.words], chains.offsets, self.transitions
        )

        text_ids = chains.texts()
        votes = np.stack(
            [
                np.bincount(text_ids, chains.letters * probs, len(texts))
                for probs in marginals.T
            ],
            axis=1,
        )
        has_prediction = (np.diff(chains.offsets) > 0) & bool(self.languages)
        predictions = np.where(
            has_prediction, votes.argmax(axis=1), len(self.languages)
        )
        score = np.divide(
            votes.max(axis=1),
            votes.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_prediction,
        )

        labels = marginals.argmax(axis=1)
        span_offsets = np.flatnonzero(change_mask(labels) | change_mask(text_ids))
        starts = chains.numbers[span_offsets]
        ends = chains.numbers[np.roll(span_offsets, -1) - 1] + 1
        columns = [starts, ends - starts, classes.take(labels[span_offsets])]
        spans = pa.StructArray.from_arrays(columns, ["start", "length", "lang"])
        text_spans = pa.ListArray.from_arrays(
            np.searchsorted(span_offsets, chains.offsets), spans
        )
        return pa.StructArray.from_arrays(
            [classes.take(predictions), score, text_spans],
            ["lang_pred", "score", "spans"],
        )


def _sanitize_text(text_col: str) -> Column:
    return make_valid_utf8(text_or_empty(text_col))


def training_sample(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Sample ``(lang, excerpt)`` rows at random offsets in up to ``texts_per_language`` distinct texts per language.

    Texts are hashed into that many buckets, and each bucket keeps the text with the minimum hash. Each task thus
    shuffles one row per bucket regardless of language skew, rare languages are never missed, and duplicates count once.
    """
    text = col("text")
    text_hash = xxhash64(lit(config.seed), "text")
    texts = labelled_df.select("lang", _sanitize_text("text").alias("text")).filter(
        col("lang").isNotNull()
    )
    first_letter = regexp_instr(text, lit(r"\p{L}"))
    start = (
        pmod(
            shiftright(text_hash, 24),
            greatest(length(text) - config.excerpt_chars, lit(0)) + 1,
        )
        + 1
    )
    candidate, fallback = (
        substring(text, pos.cast("int"), config.excerpt_chars)
        for pos in (start, first_letter)
    )
    excerpts = texts.filter(text.rlike(r"\p{L}")).select(
        "*", text_hash.alias("draw"), candidate.alias("excerpt")
    )
    excerpt = when(col("excerpt").rlike(r"\p{L}"), col("excerpt")).otherwise(fallback)
    buckets = excerpts.withColumn("excerpt", excerpt).groupBy(
        "lang", pmod("draw", config.texts_per_language)
    )
    return buckets.agg(min_by("excerpt", "draw").alias("excerpt")).select(
        "lang", "excerpt"
    )


def train_tagger(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageTagger:
    """Fit a tagger on the ``training_sample`` of the input, reading only the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored. The result is independent of row order, partitioning
    and duplicates. If no usable rows remain, the tagger has no languages.
    """
    sample = stage_as_table(training_sample(labelled_df, config)).rows
    if sample.select("lang").distinct().count() > config.max_languages:
        raise ValueError(
            f"there are more than {config.max_languages} languages; raise max_languages if that is so"
        )
    examples = sample.toArrow().sort_by(
        [("lang", "ascending"), ("excerpt", "ascending")]
    )
    return LanguageTagger.fit(
        examples["excerpt"].combine_chunks(), examples["lang"].combine_chunks(), config
    )


def tag_languages(
    docs: DataFrame, tagger: LanguageTagger, text_col: str = "text"
) -> DataFrame:
    """Add each row's predicted language as ``lang_pred``, its ``score`` and its monolingual ``spans``.

    The score is the expected fraction of the text's letters that belong to words of that language. Ties go to
    the first language in code point order. A span gives the ``start`` (zero-based word index) and ``length`` of
    consecutive words with the same most probable ``lang``. Words without letters get no label and do not break
    a span.

    A text that is null, empty or has no letters is ``und`` with score 0, as is every text if the tagger has no
    languages. Long texts are labelled as one chain, without truncation. Rows are tagged independently, so
    duplicates get identical results. Other columns are preserved unless an output column has the same name.
    Empty input returns no rows.
    """
    distribute_library(docs.sparkSession)
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    chunk_bytes = _CHUNK_CELLS // len(tagger.transitions)

    @arrow_udf(RESULT_SCHEMA)
    def tag_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [tagger_bc.value.tag(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    tagged_df = isolate_input_columns(docs, found=tag_texts(_sanitize_text(text_col)))
    return restore(
        tagged_df,
        docs,
        **{name: col("found")[name] for name in ("lang_pred", "score", "spans")},
    )


def _split_passages(min_words: int) -> Column:
    """Split a tagged row's text into an array of ``(lang, text)`` passages."""

    def find_switches(spans: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span["lang"].eqNullSafe(get(spans, i - 1)["lang"])
        )

    def split_at(tokens: Column, switches: Column) -> Column:
        def build_passage(span: Column, i: Column) -> Column:
            start = when(i > 0, span["start"]).otherwise(0)
            stop = coalesce(get(switches, i + 1)["start"], size(tokens))
            return struct(
                span["lang"].alias("lang"),
                concat_range(tokens, start, stop).alias("text"),
            )

        return transform(switches, build_passage)

    def split_if_multilingual(switches: Column) -> Column:
        unsplit = array(
            struct(
                coalesce(get(switches, 0)["lang"], "lang_pred").alias("lang"), "text"
            )
        )
        return when(
            size(switches) > 1,
            let(words_with_whitespace(), lambda tokens: split_at(tokens, switches)),
        ).otherwise(unsplit)

    return let(
        let(F.filter("spans", lambda span: span["length"] >= min_words), find_switches),
        split_if_multilingual,
    )


def split_by_language(
    docs: DataFrame, tagger: LanguageTagger, min_words: int = 5
) -> DataFrame:
    """Return one row per monolingual passage, with its zero-based ``passage`` index, ``text`` and ``lang_pred``.

    A passage starts where ``tag_languages`` finds a span of at least ``min_words`` words in another language, so
    names and borrowed phrases stay in their sentence. Concatenating a row's passages in order gives its exact text.

    A text with no such span is one passage in the document-level language, which is ``und`` for null or empty text.
    Long texts are split at every switch, without truncation. Duplicate rows get identical passages. Other columns are
    copied to each passage unless an output column has the same name. Empty input returns no rows.
    """
    isolated_df = isolate_input_columns(docs, text=col("text"))
    passages = posexplode_outer(_split_passages(min_words)).alias("number", "passage")
    split_df = tag_languages(isolated_df, tagger).select(*isolated_df.columns, passages)
    return restore(
        split_df,
        docs,
        text=col("passage.text"),
        passage=col("number"),
        lang_pred=col("passage.lang"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score. A third of the documents are ``held_out`` for evaluation."""
    docs = spread(spark.read.parquet(f"{data_dir}/documents.parquet"))
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    tagged_df = tag_languages(
        docs.select("doc_id", "text"), train_tagger(docs.filter(~held_out))
    )
    return tagged_df.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
