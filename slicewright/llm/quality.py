"""Document-level and host-level quality filters.

If most of a host's documents fail, even those that pass are likely to be spam. Each host's failure
rate is shrunk towards a beta prior fitted across all hosts (empirical Bayes), so that a small host
is not rejected because of a few bad documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
)
from slicewright.llm.rows import select_keyed_text, exclude_rejected
from slicewright.llm.tasks import map_column
from slicewright.llm.words import Words, factorize_pairs
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize, measured

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and host statistics.

    ``source_col`` names a column of URLs or host names. A document is kept unless it fails the base
    rules or its host's smoothed failure rate is too high. Null text has no words and fails. If the
    source is null or blank, or the column is missing, the document has no host and only the base rules
    apply. Duplicate rows are counted separately.
    """
    metrics_schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = map_column(
        select_keyed_text(docs, extract_host(docs, source_col).alias("host")),
        "text",
        measure,
        metrics_schema,
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    metrics = materialize(metrics.withColumn("base_failed", base_failed))

    assessed = lookup(metrics, estimate_host_failure_rates(metrics), ["host"])
    host_failed = F.coalesce(
        F.col("host_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return assessed.withColumns(
        {"host_failed": host_failed, "kept": ~F.col("base_failed") & ~host_failed}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``."""
    return exclude_rejected(
        docs,
        assess_quality(docs, rules, source_col).where(~F.col("kept")),
        host=extract_host(docs, source_col),
    )


def extract_host(docs: DataFrame, source_col: str) -> Column:
    """Extract the lowercase host from a URL, stripping ``www.``. Non-URL values are treated as host names."""
    source = F.trim(
        (F.col(source_col) if source_col in docs.columns else F.lit(None)).cast(
            "string"
        )
    )
    url_host = F.regexp_extract(
        source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    host = F.lower(F.when(url_host != "", url_host).otherwise(source))
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def estimate_host_failure_rates(metrics: DataFrame) -> DataFrame:
    """Return each host's document count (``host_docs``) and posterior mean failure rate (``host_rate``)."""
    n = F.col("host_docs")
    failures = F.col("failures").cast("double")
    hosts, stats = measured(
        metrics.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"), F.count_if("base_failed").alias("failures")
        ),
        materialize,
        n_hosts=F.count("*"),
        n_docs=F.sum(n),
        n_failures=F.sum(failures),
        squared_sizes=F.sum(n.cast("double") * n),
        squared_rates=F.sum(failures * failures / n),
    )
    alpha, beta = fit_beta_prior(**stats)
    return hosts.select(
        "host",
        "host_docs",
        ((failures + alpha) / (n + alpha + beta)).alias("host_rate"),
    )


def fit_beta_prior(
    n_hosts: int,
    n_docs: int,
    n_failures: float,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates using Kleinman's (1973) method of moments.

    Binomial sampling variance is subtracted from the observed variance, with hosts weighted by document count.
    """
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not n_hosts:
        return min_weight / 2, min_weight / 2
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    excess_var = squared_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess_var = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    weight = (
        min(max(max_excess_var / excess_var - 1, min_weight), max_weight)
        if excess_var > 0
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``METRIC_COLUMNS`` for each text.

    The metrics count words, code points in words, ``SYMBOLS``, duplicates of earlier lines (ignoring lines
    with no words), and words covered by a repeated n-gram of ``REPEAT_WIDTH`` words.
    """
    data, offsets = flatten_bytes(texts)
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(
            lengths_to_offsets(word_lengths[words.ids])[words.offsets]
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(data, offsets, words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> np.ndarray:
    newlines = np.flatnonzero(data == ord("\n"))
    boundaries = np.sort(np.concatenate([offsets, newlines, newlines + 1]))
    lines_with_words = np.flatnonzero(
        np.diff(np.searchsorted(words.first_bytes, boundaries))
    )
    line_ids = (
        to_binary_array(data, boundaries)
        .take(lines_with_words)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_idx = np.searchsorted(offsets, boundaries[lines_with_words], side="right") - 1
    sorted_keys = np.sort(text_idx << 32 | line_ids)
    return np.bincount(
        sorted_keys[~run_start_mask(sorted_keys)] >> 32, minlength=len(offsets) - 1
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, shingle_ids = words.shingle_ids(REPEAT_WIDTH)
    pair_ids = factorize_pairs(text_idx, shingle_ids)
    repeated = np.flatnonzero(np.bincount(pair_ids)[pair_ids] > 1)
    shingle_starts = (
        words.offsets[text_idx[repeated]]
        + repeated
        - np.searchsorted(text_idx, text_idx[repeated])
    )
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WIDTH):
        covered[shingle_starts + offset] = True
    return np.diff(lengths_to_offsets(covered)[words.offsets])
