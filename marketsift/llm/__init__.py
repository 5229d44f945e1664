"""Operators that preprocess a text corpus for language model training.

| Module | Purpose |
|---|---|
| ``warc`` | reads and writes WARC web archives |
| ``main_text`` | extracts the main content of a web page |
| ``language_id`` | identifies language at the document and word level |
| ``periodic_runs`` | detects and collapses consecutively repeated text |
| ``conversations`` | repairs role ordering in conversations |
| ``quality`` | filters out documents that are outliers for their language and source |
| ``line_dedup`` | deduplicates runs of lines, keeping the first occurrence |
| ``substring_dedup`` | deduplicates long byte substrings, keeping the first occurrence |
| ``simhash`` | clusters near-duplicates |
| ``neighbours`` | finds each vector's nearest neighbours |
| ``mixing`` | upsamples and downsamples sources to match target weights |
| ``packing`` | packs token ids into fixed-capacity sequences |
| ``token_files`` | stores token ids in a compact, random-access format |

Most modules end with a job that takes ``(spark, data_dir)`` and applies the operator to a whole table: ``documents``
(doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding) or ``pages`` (page_id, url, html).
Nothing outside this package depends on it.
"""
