"""Tests that lexicon lookups and BPE merges produce the same ids as the tokenizers library."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from samefolk.llm import bpe, queries
from samefolk.llm.transducer import Transducer, compile_lexicon
from samefolk.llm.vocabulary import (
    Vocabulary,
    encode_texts,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from tests.llm.support import (
    bag,
    documents,
    make_edge_case_rows,
    random_text,
    read_stored_rows,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)
FRAGMENTS = [*"aaeEtÉßÿΣςя \n\t.,!'1<|", "'s", "  ", "the", "<|endoftext|>", " ", "́"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def loaded(name):
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), Vocabulary(read_tokenizer_definition(path))


def tokenize_with_reference(name, text):
    reference = loaded(name)[0]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        reference.decode(ids, skip_special_tokens=False),
    )


def build_transducer(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries.items()))
    return Transducer(str(tmp_path / "lexicon"))


@parametrize_tokenizers
@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_round_trip_matches_reference_for_arbitrary_texts(name, texts):
    vocabulary = loaded(name)[1]
    ids = encode_texts(pa.array(texts), vocabulary.encode_words)
    actual = list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist()))
    assert actual == [tokenize_with_reference(name, text)[1:] for text in texts]


@parametrize_tokenizers
def test_encoding_matches_reference_for_low_code_points(name):
    texts = [f"{c} a{c}b {c}{c}.\n{c} \n \n x{c}" for c in map(chr, range(0x3100))]
    ids = encode_texts(pa.array(texts), loaded(name)[1].encode_words)
    assert ids.to_pylist() == [tokenize_with_reference(name, text)[1] for text in texts]


def test_transducer_accepts_exactly_the_lexicon_words(tmp_path):
    entries = {"t": [7], "tap": [1, 2], "taps": [1, 3], "top": [4], "tops": [4, 5]}
    entries |= {"é": [6], " ": []}
    words = ["tops", "to", "tapss", "", "é", "x", " ", "t", "tap", "taps", "top", "è"]
    is_known, ids = build_transducer(tmp_path, entries).look_up(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_common_suffixes(tmp_path):
    stems = {"w": 1, "t": 2, "b": 3}
    suffixes = {"alked": 8, "alking": 9}
    entries = {a + b: [stems[a], suffixes[b]] for a in stems for b in suffixes}
    assert (
        build_transducer(tmp_path, entries).arcs
        == len("wtb" + "alk" + "ed" + "ing") + 1
    )


@parametrize_tokenizers
def test_round_trip_matches_reference_for_edge_cases(spark, name):
    rows = make_edge_case_rows([random_text(1, 400)] * 2)
    docs_df = documents(spark, rows)
    encoded_df = bpe.encode(
        docs_df, bpe.Lexicon.compile(docs_df, get_tokenizer_path(name), words=300)
    )
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(name)).select(
        "doc_id", "n_tokens", "ids", "decoded"
    )
    assert bag(decoded_df.collect()) == bag(
        (doc_id, *tokenize_with_reference(name, text)) for doc_id, text in rows
    )


def test_lexicon_from_empty_corpus_encodes_unseen_words(spark):
    name = "word_bpe_49k.json"
    empty_df = documents(spark, [])
    lexicon = bpe.Lexicon.compile(empty_df, get_tokenizer_path(name))
    assert bpe.encode(empty_df, lexicon).isEmpty()
    encoded = bpe.encode(documents(spark, [(1, "Unseen words")]), lexicon).first()
    assert encoded.ids == tokenize_with_reference(name, "Unseen words")[1]


def test_round_trip_query_hashes_ids_and_decoded_text(spark, sample):
    expected = []
    for doc in read_stored_rows(sample, "documents"):
        count, ids, decoded = tokenize_with_reference("word_bpe_49k.json", doc["text"])
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        expected.append((doc["doc_id"], count, *digests))
    assert bag(queries.bpe_round_trip(spark, sample).collect()) == bag(expected)
