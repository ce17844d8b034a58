"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
but the last preserve the input columns, regardless of their names. Empty input produces empty
output, and texts of any length are processed without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.decontamination import drop_contaminated, holding_items
from kerbstone.llm.language import TrigramModel, filter_by_language
from kerbstone.llm.packing import pack_documents
from kerbstone.llm.simhash import drop_near_duplicates
from kerbstone.llm.substring_dedup import (
    MIN_BYTES,
    SpanExemption,
    remove_repeats,
    count_whole_words,
)
from kerbstone.llm.tables import read_corpus_table
from kerbstone.llm.tokens import count_tokens
from kerbstone.session import materialize

PASSAGE_WORDS = 50
# A passage's average word length, including the space, is rarely below this.
MIN_BYTES_PER_WORD = 4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language found in the labelled documents.

    Texts that are null or contain no letters are dropped. The `source` column is used as the host,
    and a null source is ignored as a signal.
    """
    model = TrigramModel.fit(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, model, address="source")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and recompute `n_chars`.

    A passage needs at least 400 bytes, or at least 200 bytes and more than 50 words. If a passage
    under 400 bytes matches a benchmark item, the whole document is dropped, because removing only
    the passage would hide the contamination from the next stage. Documents whose text is removed
    entirely are also dropped. Null texts stay null and get a null `n_chars`.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")

    def is_too_short(text: bytes, start: int, stop: int) -> bool:
        return (
            stop - start < MIN_BYTES
            and count_whole_words(text, start, stop) <= PASSAGE_WORDS
        )

    def extract_snippets(text: bytes, start: int, stop: int) -> list[str]:
        if stop - start >= MIN_BYTES or is_too_short(text, start, stop):
            return []
        # A fragment of a benchmark item may match in isolation but not with its surrounding text.
        in_context = text[max(start - MIN_BYTES, 0) : stop + MIN_BYTES]
        return [
            snippet.decode(errors="ignore")
            for snippet in (text[start:stop], in_context)
        ]

    exemption = SpanExemption(
        extract_snippets, partial(holding_items, items=benchmark), drops_document=True
    )
    deduplicated = remove_repeats(
        docs, PASSAGE_WORDS * MIN_BYTES_PER_WORD, spare=is_too_short, appeal=exemption
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens plus an EOS token into a sequence. Null text yields only EOS."""
    return pack_documents(count_tokens(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
