"""Document-level quality rules and host-level quality filtering.

A page that passes every rule is still suspect if most of its site fails them. Failures are
therefore counted per host, and each host's rate is shrunk towards a beta prior fitted to all
hosts, so that a small site is not rejected for a few bad pages. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse import scratch
from tallyhouse.llm.expressions import NOT_SPACE, let, text_or_empty, words
from tallyhouse.operators.joins import join_lookup

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# Lower and upper bounds on the prior's weight, as a pseudo-count of documents per host.
PRIOR_STRENGTH = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 40
    max_stutter_percent: int = 30
    max_capital_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self, signals: Column) -> Column:
        """Return the names of the rules a document fails, given its ``text_signals``."""

        def exceeds(numerator: str, denominator: str, percent: int) -> Column:
            return 100 * signals[numerator] > percent * signals[denominator]

        checks = {
            "too_short": signals.n_words < self.min_words,
            "repetitive": exceeds("n_repeat_words", "n_words", self.max_repeat_percent),
            "symbols": exceeds("n_symbols", "n_words", self.max_symbols_per_100_words),
            "repeated_lines": exceeds(
                "n_dup_lines", "n_lines", self.max_dup_line_percent
            ),
            "stuttering": exceeds("n_stutters", "n_words", self.max_stutter_percent),
            "shouting": exceeds("n_capitals", "word_chars", self.max_capital_percent),
        }
        return array_compact(
            array(*(when(failed, name) for name, failed in checks.items()))
        )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assess each row by its ``text`` and by the host of its ``source`` (a URL or a name).

    Returns the columns in ``keep``, then ``signals``, ``failed_rules``, ``host``, the smoothed
    ``host_failure_rate``, ``host_rejected``, and ``kept`` (no rule failed and the host was not
    rejected). These replace any columns in ``keep`` with the same names.

    Null text is treated as empty, so it fails as too short. Rows without a source skip the host
    check. Duplicate rows are each counted, ids may be null, and empty input gives empty output.
    """
    evaluated_docs = scratch.materialize(
        docs.select(
            struct(*keep).alias("row"),
            text_signals(text_or_empty()).alias("signals"),
            extract_host(col("source").cast("string")).alias("host"),
        )
    ).withColumn("failed_rules", rules.failures(col("signals")))
    hosts = scratch.materialize(
        assess_hosts(evaluated_docs, rules.max_host_failure_rate)
    )
    rejected = coalesce("host_rejected", lit(False))
    output_columns = {
        "signals": col("signals"),
        "failed_rules": col("failed_rules"),
        "host": col("host"),
        "host_failure_rate": col("host_failure_rate"),
        "host_rejected": rejected,
        "kept": (size("failed_rules") == 0) & ~rejected,
    }
    return join_lookup(evaluated_docs, hosts, "host", "left").select(
        *(
            col("row")[name].alias(name)
            for name in keep
            if name.lower() not in output_columns
        ),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def assess_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute ``host_failure_rate`` and ``host_rejected`` per ``host`` from ``failed_rules``.

    The rate is the posterior mean. A host is rejected if its observed rate exceeds the prior mean
    and its posterior mean exceeds the limit by more than two posterior standard deviations.
    """
    hosts = scratch.materialize(
        evaluated_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("docs"),
            count_if(size("failed_rules") > 0).alias("failed"),
        )
    )
    prior_mean, prior_strength = _estimate_beta_prior(hosts)
    posterior_strength = col("docs") + prior_strength
    rate = (col("failed") + prior_mean * prior_strength) / posterior_strength
    margin = 2 * sqrt(greatest(rate * (1 - rate), lit(0.0)) / (posterior_strength + 1))
    exceeds_prior = col("failed") / col("docs") > prior_mean + 1e-9
    return hosts.select(
        "host",
        rate.alias("host_failure_rate"),
        (exceeds_prior & (rate - margin > max_failure_rate)).alias("host_rejected"),
    )


def extract_host(source: Column) -> Column:
    """Return the URL host, falling back to the source itself, lowercased and without 'www.'."""
    host = coalesce(try_parse_url(source, lit("HOST")), source)
    return regexp_replace(lower(host), r"^www\.", "")


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed over an entire non-null text.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (lines equal to an earlier one), ``n_stutters``
    (words equal to the previous word) and ``n_repeat_words`` (words covered by repeated 8-grams).
    """

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def build_signals(tokens: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            tokens, lambda word, i: word == get(tokens, i - 1)
        )
        signals = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_chars(SYMBOLS),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutters": size(consecutive_repeats),
            "n_repeat_words": _repeated_words(tokens),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(
        words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_signals(tokens, lines)),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with colliding hashes are built."""

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(" ", F.slice(tokens, start + 1, REPEAT_WINDOW))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    candidates = transform(
        let(_window_hashes(tokens), _find_collision_positions), build_ngram
    )
    return let(
        sort_array(
            _find_duplicates_by_key(candidates, lambda ngram: ngram.phrase)["start"]
        ),
        count_covered,
    )


def _window_hashes(tokens: Column) -> Column:
    """Hash the first two and last two words of each window, which avoids copying the window."""

    def make_pair_hasher(distance: int) -> Callable[[Column], Column]:
        return lambda values: zip_with(
            values,
            F.slice(values, distance + 1, size(values)),
            lambda left, right: xxhash64(left, right),
        )

    hashes = let(let(tokens, make_pair_hasher(1)), make_pair_hasher(REPEAT_WINDOW - 2))
    return F.slice(hashes, 1, greatest(size(tokens) - REPEAT_WINDOW + 1, lit(0)))


def _find_collision_positions(hashes: Column) -> Column:
    """Return the 0-based positions of all duplicate hashes, possibly with a few false positives."""
    # Pack half of each hash and its position into one integer, which sorts much faster than a struct.
    packed = transform(hashes, lambda value, i: shiftleft(value, 32) + i)
    colliding = _find_duplicates_by_key(packed, lambda value: shiftright(value, 32))
    positions = transform(
        colliding, lambda value: value.bitwiseAND(2**31 - 1).cast("int")
    )
    return when(size(array_distinct(hashes)) < size(hashes), positions).otherwise(
        array()
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` is not unique. Values must sort by that key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) from host rates by the method of moments."""
    rate = col("failed") / col("docs")
    mean, variance, noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / hosts.docs)
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH
    if not variance or noise == 1:
        return mean or 0.0, max_strength
    # Observed rates vary even for identical hosts, so subtract the sampling noise.
    overdispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, (
        min(max(1 / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )
