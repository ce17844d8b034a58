"""Tests for the pipeline on a corpus with injected defects, and for every query on empty tables."""

import inspect

import pytest
from pyspark import TaskContext

import corpus_pipeline
from kerbstone.llm import decontamination, queries
from kerbstone.llm.tables import read_corpus_table
from kerbstone.session import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows

ITEM = generate_text(100, 25)
PASSAGE = generate_text(101, 80)
VALID_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(20, 30)} | {
    30: generate_text(30, 4000)
}
INVALID_DOCS = {
    40: "совсем другой язык и другие буквы",
    41: None,
    42: VALID_DOCS[20],
    43: f"{VALID_DOCS[30]} more",
    44: f"{generate_text(44, 60)}.{PASSAGE}",
    45: f"{PASSAGE};{generate_text(45, 60)}",
    46: f"{generate_text(46, 60)} {ITEM}",
}
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id in VALID_DOCS else None,
            "source": "web",
        }
        for doc_id, text in (VALID_DOCS | INVALID_DOCS).items()
    ]
    tables = {"documents": rows, "benchmark": [{"item_id": 1, "text": ITEM}]}
    return write_corpus(tmp_path_factory.mktemp("corpus"), tables)


def test_each_stage_removes_its_target_defect_and_preserves_valid_documents(
    spark, folder
):
    docs, texts, dropped_ids = (
        read_corpus_table(spark, folder, "documents"),
        VALID_DOCS | INVALID_DOCS,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        remaining_texts = dict(result_df.select("doc_id", "text").collect())
        dropped_ids.append(texts.keys() - remaining_texts.keys())
        docs, texts = result_df, remaining_texts
    assert dropped_ids == [{40, 41}, {42, 43}, set(), {46}]
    assert texts == VALID_DOCS | {
        44: f"{generate_text(44, 60)}.",
        45: f";{generate_text(45, 60)}",
    }
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs, folder)
    assert_rows(corpus_pipeline.run(spark, folder), packed_df.collect())


def test_passage_dedup_removes_short_word_passages_without_masking_contamination(
    spark, tmp_path
):
    item, passage = (
        " ".join(map(str, range(*bounds))) for bounds in ((1000, 1055), (2000, 2056))
    )
    data_dir = write_corpus(tmp_path, {"benchmark": [{"item_id": 1, "text": item}]})
    rows = [
        (n, f"{n} {shared} {n}")
        for n, shared in enumerate([item, item, passage, passage])
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), data_dir
    )
    assert_rows(deduped_df.select("doc_id", "text"), [(2, "22"), (3, "33")])


def test_min_passage_length_is_51_words_regardless_of_benchmark_item_length(
    spark, tmp_path
):
    def make_numeric_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    item = make_numeric_text(100, 80)
    partial_item = make_numeric_text(500, 57)
    passage = make_numeric_text(200, 51)
    too_short = make_numeric_text(300, 50)
    items = [
        {"item_id": 1, "text": item},
        {"item_id": 2, "text": make_numeric_text(500, 80)},
    ]
    data_dir = write_corpus(tmp_path, {"benchmark": items})
    rows, expected = [], []
    for n, shared in enumerate([item, too_short, passage, partial_item]):
        remaining = shared if shared in (item, too_short) else ""
        for doc_id, template in (
            (n, "{}\n" + generate_text(n, 90)),
            (n + 10, generate_text(n + 10, 90) + " {}"),
        ):
            rows.append((doc_id, template.format(shared)))
            expected.append((doc_id, template.format(remaining)))
    deduped_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), data_dir)
    )
    assert_rows(deduped_df.select("doc_id", "text"), expected[2:])
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, data_dir)
    assert_rows(clean_df.select("doc_id", "text"), expected[2:])


def test_passage_dedup_drops_only_documents_containing_a_repeated_item(spark, tmp_path):
    repeated_item, unique_item = (
        " ".join(map(str, range(start, start + 55))) for start in (1000, 2000)
    )
    items = [{"item_id": 1, "text": repeated_item}, {"item_id": 2, "text": unique_item}]
    data_dir = write_corpus(tmp_path, {"benchmark": items})
    texts = [
        generate_text(0, 90),
        None,
        "",
        f"{repeated_item} {generate_text(3, 90)}",
        f"{generate_text(4, 90)} {repeated_item}",
        unique_item,
    ]
    rows = list(enumerate(texts))
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows).coalesce(1), data_dir
    )
    assert_rows(deduped_df.select("doc_id", "text"), [*rows[:3], rows[5]])


def test_passage_dedup_reads_at_most_one_benchmark_block_per_task(
    spark, tmp_path, monkeypatch
):
    passages = [
        " ".join(map(str, range(start, start + 56))) for start in range(1000, 1700, 100)
    ]
    items = [{"item_id": n, "text": text} for n, text in enumerate(passages[:-1])]
    data_dir = write_corpus(tmp_path, {"benchmark": items})
    log_path = tmp_path / "reads"
    original_share_blocks = decontamination._share_blocks

    class BroadcastSpy:
        def __init__(self, number, block):
            self.number, self.block = number, block

        @property
        def value(self):
            with log_path.open("a") as file:
                file.write(f"{TaskContext.get().taskAttemptId()} {self.number}\n")
            return self.block.value

    def broadcast_small_blocks(items, _):
        blocks = original_share_blocks(
            items, decontamination.Matching(block_bytes=1000)
        )
        return [BroadcastSpy(*indexed_block) for indexed_block in enumerate(blocks)]

    monkeypatch.setattr(decontamination, "_share_blocks", broadcast_small_blocks)
    rows = [(n, f"{chr(97 + n)} {passages[n // 2]} {chr(97 + n)}") for n in range(14)]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), data_dir
    )
    assert_rows(deduped_df.select("doc_id", "text"), [(12, "mm"), (13, "nn")])
    task_ids, block_ids = zip(*map(str.split, set(log_path.read_text().splitlines())))
    assert len(set(block_ids)) == 3
    assert max(map(task_ids.count, task_ids)) == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = documents(spark, make_edge_case_rows())
    result_df = materialize(stage(spark, docs, folder))
    assert {5, None, 2**62} <= {
        row.doc_id for row in result_df.select("doc_id").collect()
    }
    if name != "best_fit_packing":
        assert_columns_preserved(result_df, docs)
    empty_df = stage(spark, docs.where("false"), folder)
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, {})).collect() == []
