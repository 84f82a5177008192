"""BPE encoding and decoding. Encoding uses a precompiled lexicon of frequent corpus words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    length,
    lit,
    log2,
    octet_length,
)

from samefolk.llm.batches import Kernel, apply_arrow_kernel, map_arrow_batches, slices
from samefolk.llm.frames import sanitized_text, with_struct_fields
from samefolk.llm.transducer import Transducer, compile_lexicon
from samefolk.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    encode_texts,
    merge_by_mask,
    read_tokenizer_definition,
    split_words,
)
from samefolk.sources.files import HadoopFileSystem
from samefolk.sources.scratch import new_scratch_folder, spill

# Use large slices because each distinct word is encoded once per slice.
SLICE_BYTES = 4 << 20
LEXICON_WORD_BYTES = 64
LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer definition and the path to its compiled transducer."""

    definition: str
    file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        words: int = 200_000,
        output_dir: str | None = None,
    ) -> "Lexicon":
        """Compile a lexicon of the corpus's ``words`` most frequent words for a tokenizer file.

        The lexicon is only a cache: it works with any text and does not affect the token ids.
        It is written to ``output_dir``, by default a new folder in the shared scratch directory.
        """
        definition = read_tokenizer_definition(tokenizer_path)
        spark = docs.sparkSession
        top_words = get_frequent_words(docs, words).toArrow()["word"]
        ids = Vocabulary(definition).encode_words(top_words.combine_chunks())
        content = compile_lexicon(zip(top_words.to_pylist(), ids.to_pylist()))
        fs = HadoopFileSystem(spark, output_dir or new_scratch_folder(spark, "lexicon"))
        filename = f"{uuid4().hex}.lexicon"
        fs.publish(fs.root, filename, content)
        if output_dir is None:
            fs.remove_at_exit()
        return cls(definition, f"{fs.root}/{filename}")


def count_words(docs: DataFrame) -> DataFrame:
    """Count occurrences of each ``word``, including its leading whitespace, across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices((batch[0] for batch in batches), 4 * SLICE_BYTES):
            words, counts = pc.value_counts(split_words(texts)[0]).flatten()
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})

    partial_counts = map_arrow_batches(
        docs.select(sanitized_text().alias("text")),
        count_partition,
        "word string, count bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_frequent_words(docs: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent short words seen more than once, breaking ties by word."""
    is_short = octet_length("word") <= LEXICON_WORD_BYTES
    counts = spill(count_words(docs).filter(is_short & (col("count") > 1)))
    # Find the frequency cutoff from a histogram so that only about `top_n` words need sorting.
    bucket = floor(log2("count") * LEVELS_PER_DOUBLING)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = zip(histogram, accumulate(size for _, size in histogram))
    min_bucket = next((row[0] for row, total in cumulative_counts if total >= top_n), 0)
    return (
        counts.filter(bucket >= min_bucket).orderBy(desc("count"), "word").limit(top_n)
    )


def encode(docs: DataFrame, lexicon: Lexicon, and_decode: bool = False) -> DataFrame:
    """Add token ``ids``, packed as little-endian uint32, and the token count ``n_tokens``.

    The ids match the output of the ``tokenizers`` library without added special tokens, padding
    or truncation. Words in the lexicon are looked up; all others go through exact BPE merging.
    Null text produces no tokens. ``and_decode`` adds the result of ``decode`` in the same pass.

    Each row is encoded independently and in full, so document ids, duplicate rows and empty input
    need no special handling. Input columns with the same name as an output column are overwritten.
    """
    definition = lexicon.definition
    filename = lexicon.file.rpartition("/")[2]
    docs.sparkSession.sparkContext.addFile(lexicon.file)

    def make_kernel() -> Kernel:
        vocabulary = Vocabulary(definition)
        transducer = Transducer(SparkFiles.get(filename))

        def encode_words(words: pa.Array) -> pa.LargeListArray:
            in_lexicon, ids = transducer.look_up(words)
            return merge_by_mask(
                in_lexicon, ids, vocabulary.encode_words(words.filter(~in_lexicon))
            )

        def kernel(texts: pa.Array) -> dict:
            ids = encode_texts(texts, encode_words)
            return (
                {"ids": ids, "decoded": vocabulary.decode(ids)}
                if and_decode
                else {"ids": ids}
            )

        return kernel

    schema = "ids binary, decoded string" if and_decode else "ids binary"
    encoded_df = with_struct_fields(
        docs, apply_arrow_kernel(sanitized_text(), make_kernel, schema, SLICE_BYTES)
    )
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null gives an empty string.

    If the tokenizer has no decoder, tokens are joined with spaces.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def make_kernel() -> Kernel:
        vocabulary = Vocabulary(definition)
        return lambda ids: {"decoded": vocabulary.decode(ids)}

    return with_struct_fields(
        df, apply_arrow_kernel(coalesce("ids", lit(b"")), make_kernel, "decoded string")
    )
