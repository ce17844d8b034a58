"""Language identification that combines text likelihoods with URL and markup metadata.

By Bayes' rule, a language's posterior is proportional to the product of:

- the likelihood of the text, from a naive Bayes model of its byte trigrams;
- the host's prior, smoothed towards its domain, its top-level domain (TLD) and the whole corpus;
- the likelihood of the language tag declared in the markup.

The priors and the reliability of each tag are estimated from grouped sums of the text-only
probabilities, so they need no labels. The sums are leave-one-out, to avoid counting a row's own
text twice.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.llm.arrays import lengths_to_offsets, segment_sums
from kerbstone.llm.batches import (
    Columns,
    arrow_schema,
    content_key,
    map_texts,
    rebatch,
    broadcast_model,
    valid_text,
)
from kerbstone.llm.texts import lowercase_texts, is_letter
from kerbstone.llm.web import (
    extract_registered_domain,
    extract_host,
    extract_primary_subtag,
    extract_tld,
)
from kerbstone.operators.joins import lookup
from kerbstone.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Country-code TLDs that have one dominant language.
LANGUAGE_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_FEATURE_BITS = 16
# Fraction of a text assumed to be out-of-language content, such as names, addresses and code.
_FOREIGN_SHARE = 0.05
# Each byte appears in three trigrams, so trigrams are not independent evidence.
_TRIGRAM_OVERLAP = 3
_EVIDENCE_SCHEMA = "likelihoods array<double>, belief array<double>"
_PREDICTION_SCHEMA = (
    "language string, confidence double, text_language string, kept boolean"
)


class TrigramModel(NamedTuple):
    """Per-language log-probabilities of hashed trigrams, relative to a uniform distribution.

    The first language is `UNDETERMINED`, which uses the uniform distribution.
    """

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, labelled_docs: DataFrame) -> "TrigramModel":
        """Fit the model from trigram counts per `lang`, ignoring rows without a language."""
        train_df = labelled_docs.select(
            extract_primary_subtag(F.col("lang")).alias("lang"), valid_text()
        )
        train_df = train_df.where(F.col("lang") != UNDETERMINED)
        languages = sorted(
            row.lang
            for row in train_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
        num_cells = len(languages) << _FEATURE_BITS

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_cells, np.int64)
            for table in rebatch(batches):
                features, offsets = _hash_trigrams(table["text"])
                lang_offsets = (
                    np.searchsorted(languages, table["lang"].to_pylist())
                    << _FEATURE_BITS
                )
                np.add.at(
                    counts, np.repeat(lang_offsets, np.diff(offsets)) + features, 1
                )
            nonzero = np.flatnonzero(counts)
            yield from pa.table({"cell": nonzero, "count": counts[nonzero]}).to_batches(
                1 << 16
            )

        partial_counts = train_df.mapInArrow(count_trigrams, "cell long, count long")
        sums = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.bincount(
            sums["cell"].to_numpy(), sums["count"].to_numpy(), num_cells
        )
        counts = counts.reshape(len(languages), 1 << _FEATURE_BITS)
        ratios = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1e-9)
        log_ratios = np.log((1 - _FOREIGN_SHARE) * ratios + _FOREIGN_SHARE).astype(
            np.float32
        )
        return cls([UNDETERMINED, *languages], np.pad(log_ratios, ((1, 0), (0, 0))))

    def evidence(self, column: pa.ChunkedArray) -> Columns:
        """Return each text's log-likelihoods and their softmax, `belief` (zeros if no letters)."""
        features, offsets = _hash_trigrams(column)
        sums = [
            segment_sums(row.take(features), offsets, np.float64)
            for row in self.log_ratios
        ]
        log_likelihoods = np.column_stack(sums) / _TRIGRAM_OVERLAP
        text_probs = _softmax(log_likelihoods) * (np.diff(offsets) > 0)[:, None]
        return {"likelihoods": list(log_likelihoods), "belief": list(text_probs)}


@dataclass(frozen=True)
class FusionConfig:
    """Settings for weighting evidence and filtering rows.

    `smoothing` is the weight of the parent prior, as a pseudo-count of documents. `trust` is the
    assumed accuracy of a declared language or country-code TLD, before updating on the corpus.
    """

    smoothing: float = 10.0
    trust: float = 0.9
    min_confidence: float = 0.65
    accepted: Collection[str] | None = None

    def __post_init__(self):
        if self.smoothing <= 0 or not 0 <= self.trust < 1:
            raise ValueError(f"{self} is out of range.")


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | str | None = None,
    declared_lang: Column | str | None = None,
    ids: Sequence[Column | str] = ("doc_id",),
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict each row's language from its `text`, its URL or host, and its declared language tag.

    Returns the `ids`, the most likely `language`, its posterior `confidence`, the text-only
    prediction `text_language`, and `kept`. A row is kept if it has letters and an accepted language
    that meets the confidence threshold. A text that fits no language is `UNDETERMINED`. Null texts
    and texts without letters are also `UNDETERMINED`, with a confidence of 0. A null address or tag
    is ignored, duplicate rows each count, and ties go to the first language in the model.
    """
    null_string = F.lit(None).cast("string")
    inputs = docs.select(
        F.struct(*ids).alias("ids"),
        extract_host(null_string if address is None else address).alias("host"),
        extract_primary_subtag(
            null_string if declared_lang is None else declared_lang
        ).alias("tag"),
        valid_text(),
    )
    model_bc = broadcast_model(docs.sparkSession, model)
    languages = model.languages
    scored = map_texts(
        inputs, lambda texts: model_bc.value.evidence(texts), _EVIDENCE_SCHEMA
    )
    domain_cols = {
        "domain": extract_registered_domain("host"),
        "suffix": extract_tld("host"),
    }
    evidence = materialize(scored).withColumns(domain_cols)

    prob_sums = F.array(*(F.sum(F.col("belief")[i]) for i in range(len(languages))))
    corpus_sums = np.array(
        [total or 0.0 for total in evidence.select(prob_sums).first()[0]]
    )

    def sum_probs_by(key_col: str, *parent_cols: str) -> DataFrame:
        non_null = evidence.where(F.col(key_col).isNotNull())
        return non_null.groupBy(key_col, *parent_cols).agg(
            prob_sums.alias(f"{key_col}_sums")
        )

    host_sums = sum_probs_by("host", *domain_cols)
    for level in domain_cols:
        host_sums = lookup(host_sums, sum_probs_by(level), [level]).drop(level)
    joined = lookup(lookup(evidence, host_sums, ["host"]), sum_probs_by("tag"), ["tag"])

    schema = StructType(
        [evidence.schema["ids"], *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    pa_schema = arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = _posteriors(batch, languages, corpus_sums, fusion)
            predictions = _predict_languages(
                posteriors, _to_matrix(batch["belief"], languages), languages, fusion
            )
            yield pa.record_batch([batch["ids"], *predictions], schema=pa_schema)

    prediction_cols = StructType.fromDDL(_PREDICTION_SCHEMA).names
    return joined.mapInArrow(predict, schema).select("ids.*", *prediction_cols)


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | str | None = None,
    declared_lang: Column | str | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return the rows that `identify_languages` marks as `kept`, preserving all columns."""
    metadata_cols = [col for col in (address, declared_lang) if col is not None]
    key = content_key("text", *metadata_cols).alias("key")
    predictions = identify_languages(docs, model, address, declared_lang, [key], fusion)
    rejected_keys = materialize(predictions.where("NOT kept").select("key").distinct())
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    return lookup(keyed_docs, rejected_keys, ["key"], "left_anti").select("row.*")


def _hash_trigrams(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and the offsets of each text."""
    texts = lowercase_texts(column)
    letter_mask = is_letter(texts.data)
    data = np.pad(texts.data * letter_mask, 1).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).compress(letter_mask)
    features = trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    return features.astype(np.int64), lengths_to_offsets(
        segment_sums(letter_mask, texts.offsets)
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _to_matrix(column: pa.ListArray, languages: list[str]) -> np.ndarray:
    """Convert a list column with one value per language to a matrix. Null rows become zeros."""
    matrix = np.zeros((len(column), len(languages)))
    matrix[np.flatnonzero(column.is_valid())] = np.reshape(
        column.flatten(), (-1, len(languages))
    )
    return matrix


def _posteriors(
    batch: pa.RecordBatch,
    languages: list[str],
    corpus_sums: np.ndarray,
    fusion: FusionConfig,
) -> np.ndarray:
    text_probs = _to_matrix(batch["belief"], languages)

    def smooth_prior(level: str, parent_prior: np.ndarray) -> np.ndarray:
        leave_one_out = np.maximum(
            _to_matrix(batch[f"{level}_sums"], languages) - text_probs, 0
        )
        counts = leave_one_out + fusion.smoothing * parent_prior
        return counts / counts.sum(axis=1, keepdims=True)

    def apply_hints(prior: np.ndarray, hints: list[str | None]) -> np.ndarray:
        hint_probs = fusion.trust * (
            np.array(hints, object)[:, None] == np.array(languages, object)
        )
        return hint_probs + (1 - hint_probs.sum(axis=1, keepdims=True)) * prior

    corpus_prior = np.maximum(corpus_sums - text_probs, 0) + 1
    corpus_prior /= corpus_prior.sum(axis=1, keepdims=True)
    lang_by_tld = {
        tld: lang for lang, tlds in LANGUAGE_SUFFIXES.items() for tld in tlds.split()
    }
    prior = apply_hints(
        corpus_prior, list(map(lang_by_tld.get, batch["suffix"].to_pylist()))
    )
    for level in ("suffix", "domain", "host"):
        prior = smooth_prior(level, prior)
    # P(tag | language) is proportional to P(language | tag) / P(language).
    tag_likelihood = (
        smooth_prior("tag", apply_hints(corpus_prior, batch["tag"].to_pylist()))
        / corpus_prior
    )
    return _softmax(
        _to_matrix(batch["likelihoods"], languages) + np.log(prior * tag_likelihood)
    )


def _predict_languages(
    posteriors: np.ndarray,
    text_probs: np.ndarray,
    languages: list[str],
    fusion: FusionConfig,
) -> list:
    posteriors = posteriors * text_probs.any(axis=1, keepdims=True)
    labels = np.array(languages)
    confidence = posteriors.max(axis=1)
    predicted = labels[posteriors.argmax(axis=1)]
    accepted = set(languages if fusion.accepted is None else fusion.accepted) - {
        UNDETERMINED
    }
    keep_mask = np.isin(predicted, list(accepted)) & (
        confidence >= fusion.min_confidence
    )
    return [predicted, confidence, labels[text_probs.argmax(axis=1)], keep_mask]
