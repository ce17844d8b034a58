"""Tests for language identification signals and held-out accuracy. All URLs are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.llm import queries, web
from kerbstone.llm.language import (
    FusionConfig,
    TrigramModel,
    identify_languages,
    filter_by_language,
)
from kerbstone.llm.tables import read_corpus_table
from kerbstone.session import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_data_dir

# A word with the same frequency in every language.
AMBIGUOUS_TEXT = "kix"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang.upper(), generate_text(0, 3000, lang) + f" {AMBIGUOUS_TEXT}" * 200)
        for lang in SYLLABLES
    ]
    rows += [(None, "unlabelled"), ("en", None)]
    return TrigramModel.fit(create_local_df(spark, rows, "lang string, text string"))


def run_language_identification(spark, model, rows, fusion=FusionConfig()):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = create_local_df(
        spark, rows_with_ids, "doc_id long, text string, url string, tag string"
    )
    return sorted(identify_languages(df, model, "url", "tag", fusion=fusion).collect())


def site(url, language, tag=None, pages=40):
    return [
        (generate_text(seed, 30, language), url, tag) for seed in range(1, pages + 1)
    ]


def test_each_signal_resolves_ambiguous_text(spark, model):
    cases = [
        ("https://de.big.com/page", None, "de"),
        ("https://new.big.com", None, "fr"),
        ("https://unseen.org", None, "en"),
        ("https://unseen.at", None, "de"),
        (None, "fr-CA", "fr"),
    ]
    context_rows = site("de.big.com", "de") + site("www.big.com", "fr", pages=150)
    context_rows += site("other.org", "en", pages=150)
    rows = run_language_identification(
        spark,
        model,
        [(AMBIGUOUS_TEXT, url, tag) for url, tag, _ in cases] + context_rows,
    )
    assert [row.language for row in rows[:5]] == [language for *_, language in cases]


def test_unambiguous_text_overrides_url_and_tag_signals(spark, model):
    rows = [
        (generate_text(99, 30, "fr"), "shop.de", "de"),
        *site("shop.de", "de", "de"),
    ]
    first, second, *_ = run_language_identification(
        spark, model, rows, FusionConfig(accepted=["de"])
    )
    assert (first.language, first.kept, second.language, second.kept) == (
        "fr",
        False,
        "de",
        True,
    )


def test_unreliable_language_tag_is_downweighted(spark, model):
    rows = [
        (AMBIGUOUS_TEXT, None, "en"),
        *site(None, "de", "en", 200),
        *site(None, "en", None, 200),
    ]
    assert run_language_identification(spark, model, rows)[0].language == "de"


def test_posterior_matches_hand_computed_example(spark):
    # The model scores all three classes equally, so each row contributes 1/3 to every sum.
    uniform_model = TrigramModel(
        ["und", "de", "en"], np.zeros((3, 1 << 16), np.float32)
    )
    rows = [
        ("x", "a.site.de", None),
        ("x", "a.site.de", None),
        ("x", "b.site.de", None),
    ]
    expected = 0.9 + 0.1 / 3
    for n_other_docs in (2, 2, 1):
        expected = (n_other_docs / 3 + 10 * expected) / (n_other_docs + 10)
    assert run_language_identification(spark, uniform_model, rows)[
        0
    ].confidence == pytest.approx(expected)


def test_rejects_unknown_scripts_and_low_confidence_texts(spark, model):
    texts = ["совсем другой язык и другие буквы", "12 345 !!", None, AMBIGUOUS_TEXT]
    rows = run_language_identification(
        spark, model, [(text, None, None) for text in texts]
    )
    assert [row.language for row in rows[:3]] == ["und"] * 3
    assert [row.confidence for row in rows[1:3]] == [0, 0] and not any(
        row.kept for row in rows
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, [row for row in make_edge_case_rows() if row[0] != 4])
    filtered_df = filter_by_language(docs, model, "source")
    assert_rows(filtered_df.select("doc_id"), zip([5, 5, 5, None, None, 2**62]))
    assert_columns_preserved(filtered_df, docs)


def test_extracts_html_and_url_components(spark):
    page = """<HTML class=x xml:lang='pt-BR'><script>var a="</p>"</script><nav>menu</nav>
        <!-- hidden --><p>one&nbsp;two<br>three<style>p{}"""
    meta = '<html><meta content="de, en" http-equiv="Content-Language">'
    rows = [(page, "HTTPS://me@WWW.Shop.co.uk.:80/a?b"), (meta, "src7"), (None, None)]
    host = web.extract_host("url")
    extracted_df = create_local_df(spark, rows, "html string, url string").select(
        F.trim(F.regexp_replace(web.extract_visible_text("html"), r"\s+", " ")),
        web.extract_primary_subtag(web.extract_declared_language("html")),
        *(host, web.extract_registered_domain(host), web.extract_tld(host)),
    )
    expected_first = ("one two three", "pt", "www.shop.co.uk", "shop.co.uk", "uk")
    assert_rows(
        extracted_df, [expected_first, ("", "de", "src7", None, None), (None,) * 5]
    )


def test_held_out_accuracy_on_sample_data(spark):
    docs = read_corpus_table(spark, get_data_dir("sf0.01"), "documents")
    model = TrigramModel.fit(docs.where("doc_id < 500"))
    predictions = identify_languages(
        docs.where("doc_id >= 500"), model, "source", ids=["lang"]
    )
    assert (
        predictions.selectExpr("avg(int(kept AND language = lang))").first()[0] > 0.99
    )


def test_query_covers_all_documents_and_pages(spark):
    data_dir = get_data_dir("sf0.001")
    predictions = queries.identified_languages(spark, data_dir)
    row_counts = [
        read_corpus_table(spark, data_dir, name).count()
        for name in ("documents", "pages")
    ]
    assert_rows(
        predictions.select(F.count_distinct("doc_id"), F.count_distinct("page_id")),
        [row_counts],
    )
