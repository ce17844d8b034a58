"""Licence recognition by sentences (German, Manabe and Inoue, 2010), in built-in functions only.

A text is split into sentences, and those with legal phrases are normalised and mapped to the
identifiers of known licence sentences. Ordered rules then name the licences in that sequence.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import id_and_text
from kerbstone.llm.licence_rules import (
    EQUIVALENT_PHRASES,
    LEGAL_PHRASES,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    Rule,
)

UNKNOWN = "unknown"

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:[#*;%>]++|/[/*]++|--++)"
# A single line break does not end a sentence, because notices are wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s+|\n\s*\n"
_PUNCTUATION = r"[^a-z0-9.+]+|(?<!\d)[.+]|\.(?!\d)"


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Name the licences that each row's text declares, without a shuffle.

    Returns `doc_id`, the `licences` in the order of their rules, the strictest of their `terms`,
    and the `sentence_ids` in the order of the text. A legal sentence that is not known is
    `UNKNOWN`, and breaks any rule that it falls into. A text whose legal sentences fit no rule has
    `UNKNOWN` terms. One without any, such as a null or empty text, has the terms `none`. Rows are
    scanned one by one, so null and repeated ids are passed on.
    """
    if (
        unknown := {name for rule in rules for name in rule.sentences.split()}
        - sentences.keys()
    ):
        raise ValueError(f"The rules name unknown sentences: {sorted(unknown)}")
    text = F.col("text")
    parts = F.split(F.regexp_replace(text, _COMMENT_MARKS, ""), _SENTENCE_END)
    legal = F.transform(F.filter(parts, _has_legal_phrase), _normalise_sentence)
    named = F.flatten(
        F.transform(legal, lambda sentence: _match_sentence_ids(sentence, sentences))
    )
    sequence = F.when(_has_legal_phrase(text), named).otherwise(F.array())
    strictest = F.array_max(F.col("found.strictness"))
    otherwise = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return (
        id_and_text(docs)
        .withColumn("text", F.lower("text"))
        .select("doc_id", sequence.alias("sentence_ids"))
        .withColumn("found", _apply_rules(F.col("sentence_ids"), rules))
        .select(
            "doc_id",
            F.array_distinct("found.licence").alias("licences"),
            F.coalesce(F.get(F.lit(list(TERMS)), strictest), otherwise).alias("terms"),
            "sentence_ids",
        )
    )


def _has_legal_phrase(text: Column) -> Column:
    """Whether a text holds a legal phrase. Most fail the plain search, before the pattern."""
    longest_words = sorted({max(phrase.split(), key=len) for phrase in LEGAL_PHRASES})
    phrases = "|".join(phrase.replace(" ", r"\W+") for phrase in LEGAL_PHRASES)
    return reduce(or_, map(text.contains, longest_words)) & text.rlike(
        rf"\b(?:{phrases})"
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Words and version numbers between single spaces, with one spelling for equivalent phrases."""
    sentence = F.trim(
        F.regexp_replace(F.regexp_replace(sentence, _PUNCTUATION, " "), " {2,}", " ")
    )
    for pattern, phrase in EQUIVALENT_PHRASES.items():
        sentence = F.regexp_replace(sentence, pattern, phrase)
    return sentence


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The known sentences inside one, in order. There are several where full stops are missing."""
    places = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"(?<!\S)(?:{pattern})(?!\S)")), F.lit(name)
        )
        for name, pattern in sentences.items()
    )
    found = F.sort_array(F.filter(F.array(*places), lambda place: place["col1"] > 0))[
        "col2"
    ]
    return F.split(F.regexp_replace(F.array_join(found, " "), "^$", UNKNOWN), " ")


def _apply_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """The rules that match. Each uses up its sentences, so that a later rule cannot claim them."""
    table = F.array(
        *(
            F.struct(
                F.lit("".join(f"<{name}>" for name in rule.sentences.split())).alias(
                    "sequence"
                ),
                F.lit(rule.licence).alias("licence"),
                F.lit(TERMS.index(rule.terms)).alias("strictness"),
            )
            for rule in rules
        )
    )

    def apply(state: Column, rule: Column) -> Column:
        rest = F.replace(state["rest"], rule["sequence"], F.lit("<>"))
        used = F.struct(
            rest.alias("rest"), F.concat(state["found"], F.array(rule)).alias("found")
        )
        return F.when(state["rest"].contains(rule["sequence"]), used).otherwise(state)

    nothing = F.slice(table, 1, 0)
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    start = F.struct(sequence.alias("rest"), nothing.alias("found"))
    found = F.aggregate(table, start, apply)["found"]
    return F.when(F.size(identifiers) > 0, found).otherwise(nothing)
