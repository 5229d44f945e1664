"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations

import xxhash

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "rate",
    "draw",
    "copies",
    "deleted",
    "pool",
    "nth",
    "count",
    "id",
    "_own_0",
    "a.`b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "uno",
    "dos  PALABRAS",
    "é É 中文 🌊 x\x0by\x1cz\r\n",
    "<|endoftext|>\x00",
]


def prose(seed, count=120, line_words=12):
    """Generate sentences of random words from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrstd", k=rng.randint(2, 8))) for _ in range(count)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, count, line_words)
    )


def documents(spark, rows):
    """Create a DataFrame from texts (assigned IDs from 0) or from tuples that start with an ID and a text."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], SCHEMA
    )


def with_conflicting_columns(df):
    """Add each of ``CONFLICTING_COLUMNS``, using the column name as its value."""
    return df.selectExpr("*", *(f"'{name}'" for name in CONFLICTING_COLUMNS)).toDF(
        *df.columns, *CONFLICTING_COLUMNS
    )


def preserves_conflicting_columns(rows):
    """Return whether collected rows still have the values added by ``with_conflicting_columns``."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def simhash(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_groups(texts, max_distance=3):
    """Map each ID to its hex fingerprint and the smallest ID in its connected component, comparing all pairs."""
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    groups = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] != groups[b]:
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    }


def is_code(line):
    has_syntax = set(line) & set("{};=<") or re.search(r"\w\(", line, re.ASCII)
    return line[:1] in " \t\v\f\r" or not any(map(str.isalpha, line)) or has_syntax


def remove_repeated_lines(texts, min_lines=3, min_chars=200, min_texts=3):
    """Yield each deduplicated text and its removed line count, checking all runs of lines by brute force."""
    doc_frequency = Counter(
        line
        for text in set(texts)
        for line in set((text or "").split("\n"))
        if not is_code(line)
    )
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices, deleted = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for start, stop in combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(lines[i] for i in nonblank_indices[start:stop])
            is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
            if run in seen and (
                is_long or all(doc_frequency[line] >= min_texts for line in run)
            ):
                deleted.update(
                    range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                )
            seen.add(run)
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        ), len(deleted)


def remove_repeated_bytes(texts, length=100):
    """Yield each text's remaining bytes and removed spans, tracking every sliding window in a set."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        remaining_bytes = b"".join(
            data[match.start() : match.end()]
            for match in re.finditer(b"\0+", duplicate_mask)
        )
        yield remaining_bytes, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
