"""A trigram inverted index, with Boolean queries that prefilter documents for regex search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index stores
lowercase trigrams, so it supports both case-sensitive and case-insensitive patterns.
Trigrams containing a space are so common that both the index and the queries exclude them.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    split,
)

from samefolk.llm.frames import sanitized_text

BLOCK_CHARS = 65_536
MAX_EXPANSIONS = 64
MAX_CLASS_CHARS = 8
MAX_REPEATS = 8

_TRIGRAM = "(?=([^ ][^ ][^ ]))[^ ]"
# Syntax that Java and Python both accept but interpret differently: class intersection, nested
# classes, \v, octal escapes, and the flags for Unicode case and comments.
_AMBIGUOUS_SYNTAX = re.compile(
    r"&&|(?<!\\)(\\\\)*\[(\\.|[^]\\])*\[|\\[v0]|\\\d\d|\(\?[a-zA-Z-]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies the query."""
        predicates = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, predicates)


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query that every matching text satisfies, or None if no required trigram is known."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return None
    try:
        return _sequence_to_query(_parser.parse(pattern))
    except re.error:
        return None


def build_postings(docs: DataFrame) -> DataFrame:
    """Build a (``trigram``, ``doc_id``) posting for each trigram of each lowercased text.

    Very long texts are split into overlapping blocks, and trigrams are deduplicated per block.
    """
    block_pattern = lit(f"(?s)(?=(.{{3,{BLOCK_CHARS + 2}}}+)).{{1,{BLOCK_CHARS}}}+")
    blocks = explode(regexp_extract_all(lower(sanitized_text()), block_pattern, 1))
    words = array_join(array_distinct(split("block", " ")), " ")
    trigrams = array_distinct(regexp_extract_all(words, lit(_TRIGRAM), 1))
    return docs.select("doc_id", blocks.alias("block")).select(
        explode(trigrams).alias("trigram"), "doc_id"
    )


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write postings to Parquet sorted by trigram, so that scans can skip unneeded posting lists."""
    sort_cols = ("trigram", "doc_id")
    build_postings(docs).repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` whose postings satisfy at least one query, with a flag per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = index.filter(col("trigram").isin(query_trigrams))
    trigrams_by_doc = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("present")
    )
    flags = array(*(query.holds(col("present")) for query in queries))
    return trigrams_by_doc.select("doc_id", flags.alias("flags")).filter(
        array_contains("flags", True)
    )


def _and_query(terms: Iterable[Query | str | None]) -> Query | None:
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, required_terms) if required_terms else None


def _or_query(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else Query(False, alternatives)


def _literals_to_query(literals: set[str]) -> Query | None:
    minimal_literals = [
        s for s in sorted(literals) if not any(t in s for t in literals - {s})
    ]
    return _or_query(
        _and_query(re.findall(_TRIGRAM, literal)) for literal in minimal_literals
    )


def _sequence_to_query(sequence: Iterable[tuple]) -> Query | None:
    """Build a query by expanding runs of regex nodes into literals, up to the expansion limit."""
    required_terms, run_literals = [], {""}
    for node in sequence:
        node_literals = _expand_node(node)
        extended_literals = _concat_expansions(run_literals, node_literals)
        if extended_literals is None:
            required_terms += [
                _literals_to_query(run_literals),
                None if node_literals else _node_to_query(node),
            ]
        run_literals = extended_literals or node_literals or {""}
    return _and_query([*required_terms, _literals_to_query(run_literals)])


def _node_to_query(node: tuple) -> Query | None:
    match node[0].name, node[1]:
        case "SUBPATTERN", (*_, body):
            return _sequence_to_query(body)
        case "BRANCH", (_, branches):
            return _or_query(map(_sequence_to_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            _,
            body,
        ) if (
            min_count > 0
        ):
            return _sequence_to_query(list(body) * min(min_count, 3))
    return None


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a regex node can match, lowercased, or None if not a small ASCII set."""
    match node[0].name, node[1]:
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case "IN", members:
            return _union_expansions(map(_expand_node, members), MAX_CLASS_CHARS)
        case "SUBPATTERN", (*_, body):
            return _expand_sequence(body)
        case "BRANCH", (_, branches):
            return _union_expansions(map(_expand_sequence, branches), MAX_EXPANSIONS)
        case "MAX_REPEAT" | "MIN_REPEAT", (min_count, max_count, body) if (
            max_count <= MAX_REPEATS
        ):
            counts = range(min_count, max_count + 1)
            return _union_expansions(
                (_expand_sequence(list(body) * count) for count in counts),
                MAX_EXPANSIONS,
            )
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, map(_expand_node, sequence), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(
    alternatives: Iterable[set[str] | None], max_size: int
) -> set[str] | None:
    expansions = list(alternatives)
    merged = None if None in expansions else set().union(*expansions)
    return merged if merged and len(merged) <= max_size else None
