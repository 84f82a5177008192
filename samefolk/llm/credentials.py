"""Detect credentials in text using a trigram index and only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from samefolk.llm import trigrams
from samefolk.llm.frames import (
    let,
    materialize_lookup_table,
    unique_column_name,
    sanitized_text,
    join_lookup,
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that detects one kind of secret. It must not produce empty matches.

    Matches are leftmost and non-overlapping. A match is reported only if its capture ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer [A-Za-z0-9._~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) sorted by start, then rule order.

    Each span covers a full match, in zero-based code points with an exclusive end. A rule's regex
    runs only on documents whose postings satisfy its trigram query, or on all documents if it has
    no query. ``index`` is a prebuilt index of these documents (see ``trigrams.write_index``); if
    omitted, one is built on the fly.

    Null or empty text has no secrets. Rows with duplicate or null ids share postings, but each is
    still verified against its own text, regardless of length. Other columns pass through, except
    that an existing ``secrets`` column is overwritten. Empty input produces empty output.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigrams.build_trigram_query(rule.pattern))
    }
    flags_col = unique_column_name(docs, "flags")
    text_col = unique_column_name(docs, "text")
    flagged_df = docs
    if queries:
        postings = trigrams.build_postings(docs) if index is None else index
        candidates = trigrams.find_candidates(postings, list(queries.values())).toDF(
            "doc_id", flags_col
        )
        flagged_df = join_lookup(
            docs, col("doc_id"), materialize_lookup_table(candidates)
        )
    candidate_flags = {
        rule: col(flags_col)[query_idx] for query_idx, rule in enumerate(queries)
    }
    spans_per_rule = (
        when(
            candidate_flags.get(rule, lit(True)),
            _find_verified_spans(col(text_col), rule, rule_idx),
        )
        for rule_idx, rule in enumerate(rules)
    )
    sorted_spans = sort_array(flatten(array_compact(array(*spans_per_rule))))
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return (
        flagged_df.withColumn(text_col, sanitized_text())
        .withColumn("secrets", secrets)
        .drop(flags_col, text_col)
    )


def _find_verified_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the rule's spans, computed from match and gap lengths, or null if nothing matches."""

    def build_span(match: Column, end: Column) -> Column:
        group_text = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        group_length = length(group_text)
        fields = {
            "start": end - length(match),
            "place": lit(rule_idx),
            "kind": lit(rule.kind),
            "end": end,
        }
        return when(
            group_length >= rule.min_length,
            struct(*(v.alias(k) for k, v in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_sums(offset_deltas), build_span)
        return when(size(matches) > 0, array_compact(spans))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), ceil(log2(size(values)))), values, scan_step)

    return let(numbers, scan)
