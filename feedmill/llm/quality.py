"""Quality filters based on word counts and compression ratio bounds.

The compression ratio of prose depends mostly on its length. Text with a much lower ratio is repetitive, and text
with a much higher ratio is noise, such as encoded files. The check runs on the whole document and on fixed-size
chunks, which catch low-quality sections that the surrounding text would average out.

Fixed bands must be wide to suit any corpus. `fit_rules` raises the lower bounds to match a specific corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log2,
    octet_length,
    percentile,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedmill.llm.batches import sliced_udf
from feedmill.llm.frames import with_struct_fields

_WHITESPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
# Size of the zstandard frame and block headers, a fixed overhead that is excluded from the ratio.
_HEADER_BYTES = 9
# Fitting a bound requires a minimum sample size. The bound is the usual outlier cutoff of 3.5 standard deviations
# below the median, with a minimum relative margin because a bucket of very similar texts has almost no variance.
_MIN_TEXTS = 30
_OUTLIER_STDDEVS = 3.5
_MIN_MARGIN = 0.08
_STDDEVS_PER_IQR = 1.349

_QUALITY_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "compression_ratio": pa.float64(),
        "n_chunks": pa.int64(),
        "n_repetitive_chunks": pa.int64(),
        "n_incompressible_chunks": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `bands` holds (bytes, min ratio, max ratio) rows, interpolated on a log scale.

    The default bands leave a wide margin around prose in alphabetic scripts. Chinese and Japanese compress
    less and need higher upper bounds. `raised` is set by `fit_rules` and holds rows of (bytes per four characters,
    bytes, multiplier for the document-level min ratio).
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 25
    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.38, 1.00),
        (256, 0.36, 0.92),
        (512, 0.33, 0.80),
        (1024, 0.28, 0.73),
        (4096, 0.22, 0.68),
        (16384, 0.18, 0.64),
        (65536, 0.15, 0.62),
    )
    raised: tuple[tuple[int, float, float], ...] = ()

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for a text of this size."""
        sizes, min_ratios, max_ratios = zip(*self.bands)
        log_size, knots = np.log(n_bytes), np.log(sizes)
        return float(np.interp(log_size, knots, min_ratios)), float(
            np.interp(log_size, knots, max_ratios)
        )

    def factor(self, char_width: int, n_bytes: int) -> float:
        """Return the multiplier for the minimum ratio. Texts shorter than every fitted size keep the fixed bound."""
        knots = [
            knot for fitted_width, *knot in self.raised if fitted_width == char_width
        ]
        if not knots:
            return 1.0
        sizes, factors = zip(*knots)
        return float(np.interp(np.log(n_bytes), np.log(sizes), factors, left=1.0))


def fit_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> QualityRules:
    """Return `rules` with the document-level lower bounds fitted to the compression ratios of `docs` in one pass.

    Texts are bucketed by size, in log2 steps of 0.5, and by bytes per character, because multi-byte scripts
    compress better. Texts outside the fixed band are excluded, and each bucket is deduplicated by text prefix so
    that duplicates do not skew the distribution. Bounds are never lowered, and a script with too few samples
    keeps the fixed ones. Only one row per bucket is collected to the driver.
    """
    ratio_udf = sliced_udf(partial(_ratios_in_band, rules), "double")
    bucket_stats = (
        docs.where(col("text") != "")
        .select(
            expr("4L * octet_length(text) DIV length(text)").alias("width"),
            floor(2 * log2(octet_length("text"))).alias("step"),
            xxhash64(substring("text", 1, 64)).alias("beginning"),
            ratio_udf("text").alias("ratio"),
        )
        .where("ratio IS NOT NULL")
        .groupBy("width", "step", "beginning")
        .agg(F.min("ratio").alias("ratio"))
        .groupBy("width", "step")
        .agg(
            count("*").alias("n_texts"),
            percentile("ratio", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .where(col("n_texts") >= _MIN_TEXTS)
    )
    fitted_factors = []
    for char_width, size_bucket, _, (q1, median, q3) in sorted(bucket_stats.collect()):
        n_bytes = 2 ** ((size_bucket + 0.5) / 2)
        margin = max(
            _OUTLIER_STDDEVS * (q3 - q1) / _STDDEVS_PER_IQR, _MIN_MARGIN * median
        )
        min_ratio, _ = rules.band(n_bytes)
        fitted_factors.append(
            (
                char_width,
                n_bytes,
                max((median - margin) / min_ratio, 1.0) if min_ratio else 1.0,
            )
        )
    return replace(rules, raised=tuple(fitted_factors))


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail result for each full `text`, without a shuffle.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by a repeated word n-gram. `base_failed` is true when there are
    too few words or too many repeated ones. `kept` also requires `compression_ratio` and enough
    chunks to be within their bands; `reason` names the first rule that failed.

    Null text is treated as empty: it has no ratio and fails. Rows are evaluated independently, so duplicates get
    the same result and empty input returns no rows. Other columns pass through unless a metric has the same name.
    """
    return with_struct_fields(docs, _quality_column(rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `with_quality` would mark as `kept`, without adding columns."""
    return docs.where(_quality_column(rules)["kept"])


def _quality_column(rules: QualityRules):
    return sliced_udf(
        partial(_evaluate_texts, rules), from_arrow_type(_QUALITY_TYPE).simpleString()
    )("text")


def _make_compressor(rules: QualityRules) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=rules.level, write_content_size=False)


def _compression_ratio(compressor: zstandard.ZstdCompressor, data: bytes) -> float:
    return (len(compressor.compress(data)) - _HEADER_BYTES) / len(data)


def _ratios_in_band(rules: QualityRules, texts: pa.Array) -> pa.Array:
    """Return ratios, or null outside the fixed band. Rounding limits cardinality to save memory in exact quartiles."""
    compressor = _make_compressor(rules)

    def ratio_if_in_band(text: bytes) -> float | None:
        ratio, (min_ratio, max_ratio) = _compression_ratio(
            compressor, text
        ), rules.band(len(text))
        return round(ratio, 3) if min_ratio <= ratio <= max_ratio else None

    return pa.array(
        [
            ratio_if_in_band(text) if text else None
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.float64(),
    )


def _evaluate_texts(rules: QualityRules, texts: pa.Array) -> pa.Array:
    compressor = _make_compressor(rules)
    return pa.array(
        [
            _evaluate_text(text or b"", rules, compressor)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        _QUALITY_TYPE,
    )


def _evaluate_text(
    text: bytes, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> dict:
    compute_ratio = partial(_compression_ratio, compressor)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)

    doc_ratio = compute_ratio(text) if text else None
    min_ratio, max_ratio = rules.band(max(len(text), 1))
    if n_chars := len(text.translate(None, _UTF8_CONTINUATIONS)):
        min_ratio *= rules.factor(4 * len(text) // n_chars, len(text))
    chunk_ratios = [
        compute_ratio(text[start : start + rules.chunk_bytes])
        for start in _chunk_starts(len(text), rules.chunk_bytes)
    ]
    chunk_min, chunk_max = rules.band(rules.chunk_bytes)
    n_below = sum(ratio < chunk_min for ratio in chunk_ratios)
    n_above = sum(ratio > chunk_max for ratio in chunk_ratios)

    violations = {
        "few_words": len(words) < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * len(words),
        "repetitive": doc_ratio is not None and doc_ratio < min_ratio,
        "incompressible": doc_ratio is not None and doc_ratio > max_ratio,
        "bad_chunks": 100 * (n_below + n_above)
        > rules.max_bad_chunk_percent * len(chunk_ratios),
    }
    reason = next((rule for rule, violated in violations.items() if violated), None)
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _WHITESPACE + _UTF8_CONTINUATIONS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["few_words"] or violations["repeated_words"],
        "kept": reason is None,
        "reason": reason,
        "compression_ratio": doc_ratio,
        "n_chunks": len(chunk_ratios),
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
    }


def _chunk_starts(n_bytes: int, chunk_size: int) -> list[int]:
    """Return chunk offsets, or none for text shorter than a chunk. The last chunk may overlap to stay full size."""
    return (
        [*range(0, n_bytes - chunk_size, chunk_size), n_bytes - chunk_size]
        if n_bytes >= chunk_size
        else []
    )


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared exactly."""
    hashes = np.fromiter(
        map(hash, zip(*(islice(words, offset, None) for offset in range(ngram_size)))),
        np.int64,
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[start : start + ngram_size]) for start in candidates)
    starts = [
        start
        for start in candidates
        if counts[tuple(words[start : start + ngram_size])] > 1
    ]
    return int(np.minimum(np.diff(starts, append=len(words)), ngram_size).sum())
