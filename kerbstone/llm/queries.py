"""Queries that run each operator with production settings on a data directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.backoff import score_documents
from kerbstone.llm.classifier import NaiveBayesSvm
from kerbstone.llm.decontamination import flag_contaminated
from kerbstone.llm.language import TrigramModel, identify_languages
from kerbstone.llm.licences import scan_licences
from kerbstone.llm.packing import pack_documents
from kerbstone.llm.repetition import evaluate_repetition
from kerbstone.llm.simhash import near_duplicate_groups
from kerbstone.llm.substring_dedup import find_repeats
from kerbstone.llm.tables import read_corpus_table
from kerbstone.llm.token_store import read_tokens, write_tokens
from kerbstone.llm.tokens import count_tokens
from kerbstone.llm.web import extract_declared_language, extract_visible_text
from kerbstone.operators.rows import union_all
from kerbstone.session import scratch_folder

QUALITY_THRESHOLD = 0.3
MIN_PASSAGE_WORDS = 51

_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    return pack_documents(count_tokens(read_corpus_table(spark, data_dir, "documents")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where(f"NOT {_HELD_OUT}").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = NaiveBayesSvm().fit(docs, train_labels).score(docs)
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", prediction_expr
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and underlying repetition metrics."""
    metrics_df = evaluate_repetition(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return metrics_df.select(*leading_cols, *metrics_df.drop(*leading_cols).columns)


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a temporary token store, read it back and checksum the token ids."""
    path = scratch_folder(spark, "tokens")
    write_tokens(read_corpus_table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text.

    Also reports duplicate passages of over 50 words, including those too short to be removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_repeats(docs, passage_words=MIN_PASSAGE_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
        "size(passages) > 0 AS has_repeated_passage",
        "aggregate(passages, 0L, (total, one) -> total + one.stop - one.start) AS n_passage_bytes",
        "passages",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by `doc_id` or `page_id`.

    The text model is trained on the documents' `lang` column. A document's `source` is used as its
    host. Only pages have a domain suffix and markup.
    """
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    columns = {
        "text": extract_visible_text("html"),
        "declared": extract_declared_language("html"),
    }
    combined_df = union_all(
        [docs.withColumnRenamed("source", "url"), pages.withColumns(columns)]
    )
    model = TrigramModel.fit(docs)
    return identify_languages(
        combined_df, model, "url", "declared", ids=["doc_id", "page_id"]
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts from the corpus."""
    return score_documents(read_corpus_table(spark, data_dir, "documents"))


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))
