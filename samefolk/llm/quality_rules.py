"""Filter out texts that are too short, too repetitive, or contain too many markup symbols."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    size,
    struct,
    when,
)

from samefolk.llm.batches import apply_arrow_kernel
from samefolk.llm.frames import unique_column_name, sanitized_text, with_struct_fields
from samefolk.llm.repetition import COUNT_COLUMNS, WordBatch, compute_repetition_counts

_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class Thresholds:
    """Quality filter thresholds; line and n-gram limits are fractions of a text's characters.

    The defaults allow a short page with identical header and footer lines. ``top_ngram`` and
    ``dup_ngram`` are keyed by n-gram size in words. Short n-grams repeat in any long prose, so
    their limits reject only texts dominated by them, such as one that repeats every word.
    """

    min_words: int = 20
    repeat_words_percent: int = 30
    dup_lines: float = 0.3
    top_ngram: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.4, 3: 0.45, 4: 0.5}
    )
    dup_ngram: Mapping[int, float] = field(
        default_factory=lambda: (
            {2: 0.9, 3: 0.8, 4: 0.7, 5: 0.6, 6: 0.55, 7: 0.5, 8: 0.45, 9: 0.42, 10: 0.4}
        )
    )
    symbols_per_word: float = 0.25


def judge(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Evaluate the rules, adding the counts below, ``failed_rules``, ``base_failed`` and ``kept``.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts the
    characters ``#*$%&|<>``. ``n_lines`` and ``line_chars`` cover non-blank lines; ``n_dup_lines``
    and ``dup_line_chars`` cover those that duplicate an earlier line. ``dup_<n>gram_chars`` counts
    the characters in repeated word n-grams, including the first occurrence, and ``n_repeat_words``
    counts the words in repeated 8-grams. ``top_<n>gram_chars`` is the maximum number of characters
    covered by a single repeated n-gram.

    ``failed_rules`` lists rule names. ``base_failed`` flags too few words or too many repeated
    words; null and empty texts have zero counts and fail this check. Each row is evaluated
    independently on its full text, and a value equal to a threshold passes. Existing columns with
    the output names are overwritten, and an empty input gives an empty result.
    """
    counts_df = with_struct_fields(docs, _compute_text_counts())
    failures = _build_failure_conditions(struct(*COUNT_COLUMNS), thresholds)
    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    return counts_df.withColumns(
        {
            "base_failed": failures["few_words"] | failures["repeat_words"],
            "kept": size(failed_rules) == 0,
            "failed_rules": failed_rules,
        }
    )


def filter_by_quality(
    docs: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that pass every rule in ``judge``, with only the input columns."""
    counts_col = unique_column_name(docs, "counts")
    any_failed = greatest(
        *_build_failure_conditions(col(counts_col), thresholds).values()
    )
    return (
        docs.withColumn(counts_col, _compute_text_counts())
        .filter(~any_failed)
        .drop(counts_col)
    )


def _compute_text_counts() -> Column:
    return apply_arrow_kernel(
        sanitized_text(),
        lambda: lambda texts: compute_repetition_counts(WordBatch(texts)),
        _SCHEMA,
    )


def _build_failure_conditions(
    counts: Column, thresholds: Thresholds
) -> dict[str, Column]:
    num_words = counts["n_words"]
    num_chars = counts["word_chars"]
    ngram_limits = {
        f"top_{n}gram": limit for n, limit in thresholds.top_ngram.items()
    } | {f"dup_{n}gram": limit for n, limit in thresholds.dup_ngram.items()}
    return {
        "few_words": num_words < thresholds.min_words,
        "repeat_words": 100 * counts["n_repeat_words"]
        > thresholds.repeat_words_percent * num_words,
        "dup_lines": counts["dup_line_chars"]
        > thresholds.dup_lines * counts["line_chars"],
        **{
            name: counts[f"{name}_chars"] > limit * num_chars
            for name, limit in ngram_limits.items()
        },
        "symbols": counts["n_symbols"] > thresholds.symbols_per_word * num_words,
    }
