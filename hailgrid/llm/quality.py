"""A document quality classifier using a sparse rule ensemble over full-text statistics.

The statistics and rules are Spark expressions, so scoring takes one pass with no Python UDFs or
shuffles. Use `print(model)` to see why documents are rejected.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
    zip_with,
)

from hailgrid.functions.columns import with_columns_no_pushdown
from hailgrid.llm.documents import WORD_PATTERN, select_id_and_text, sanitized_text
from hailgrid.llm.rule_ensemble import RuleEnsemble, fit_rules

# Maximum number of labelled documents used for training, sampled by the hash of their id.
MAX_EXAMPLES = 10_000


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES, seed: int = 0
) -> RuleEnsemble:
    """Fit a classifier on the texts in `docs`, joined by `doc_id` to the `quality` in `labels`.

    Null ids and labels other than 0 or 1 are ignored; conflicting labels resolve to the minimum.
    If either class is missing, the model predicts the smoothed base rate (0.5 with no examples).
    """
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(most_examples)
    )
    names = list(_text_statistic_columns())
    features = _with_statistics(texts.join(broadcast(sampled_labels), "doc_id"), names)
    deduplicated = features.groupBy("doc_id").agg(
        F.min(struct("label", *names)).alias("example")
    )
    examples = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    statistics = {name: examples[name].to_numpy() for name in names}
    return fit_rules(statistics, examples["label"].to_numpy(), seed=seed)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability that it is high quality.

    Duplicate rows are preserved. Null and empty texts are scored normally, with all statistics
    equal to 0. Empty input returns no rows.
    """
    features = _with_statistics(select_id_and_text(docs), model.statistics())
    return features.select("doc_id", model.probability().alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all their columns."""
    packed = docs.select(struct("*").alias("document"), sanitized_text().alias("text"))
    features = _with_statistics(packed, model.statistics())
    return features.filter(model.probability() >= threshold).select("document.*")


def _with_statistics(df: DataFrame, names: Iterable[str]) -> DataFrame:
    statistics = _text_statistic_columns()
    stat_columns = {name: statistics[name].cast("double") for name in sorted(names)}
    regexes = {"words": WORD_PATTERN, "lines": r"[^\n]+"}
    arrays = {
        name: regexp_extract_all("text", lit(regex), 0)
        for name, regex in regexes.items()
    }
    return (
        with_columns_no_pushdown(df.withColumns(arrays), stat_columns)
        if stat_columns
        else df
    )


def _text_statistic_columns() -> dict[str, Column]:
    """Build statistics over `text`, `words` and `lines` that suit any space-delimited language."""
    n_chars = length("text")
    n_words = size("words")
    n_lines = size("lines")
    bigrams = zip_with(
        "words", F.slice("words", 2, n_words), lambda a, b: xxhash64(a, b)
    )

    def count_matches(pattern: str) -> Column:
        return size(regexp_extract_all("text", lit(pattern), 0))

    def count_distinct(values: Column | str) -> Column:
        return size(array_distinct(values))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    return {
        "word_count": n_words,
        "characters_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(count_matches(r"\p{N}"), n_chars),
        "symbol_share": safe_divide(count_matches(r"[^\p{L}\p{M}\p{N}\s.,]"), n_chars),
        "stops_per_word": safe_divide(count_matches(r"[.,]"), n_words),
        "repeated_word_share": safe_divide(n_words - count_distinct("words"), n_words),
        "repeated_pair_share": safe_divide(n_words - count_distinct(bigrams), n_words),
        "repeated_line_share": safe_divide(n_lines - count_distinct("lines"), n_lines),
    }
