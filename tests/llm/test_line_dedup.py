from __future__ import annotations

from collections import Counter
from hashlib import sha256

import duckdb

from spinledger.llm.line_dedup import (
    LINE_DEDUP_REPORT_SQL,
    drop_common_lines,
    line_dedup_report,
)
from tests.comparison import to_sorted_tuples, find_first_difference
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_documents_df,
    read_table,
    read_document_texts,
)


def test_report_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_table(medium_dir, "documents"))
        expected = connection.sql(LINE_DEDUP_REPORT_SQL).to_arrow_table()
    report_df = line_dedup_report(spark, medium_dir)
    assert find_first_difference(report_df.toArrow(), expected) is None
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_no_python_udfs(report_df)


def test_report_matches_python_reference_on_dirty_data(spark, dirty_dir):
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    lines_by_doc = {
        doc_id: (text or "").split("\n")
        for doc_id, text in read_document_texts(dirty_dir).items()
    }
    expected = []
    doc_frequency = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(normalize_line, lines)) - {""}
    )
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line for line in lines if doc_frequency[normalize_line(line)] < 10
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                sha256("\n".join(retained_lines).encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(line_dedup_report(spark, dirty_dir)) == to_sorted_tuples(
        expected
    )


def test_drops_lines_whose_normalized_key_reaches_min_documents(spark):
    texts = [
        "Menu\nfirst\n\nÄ\nmenu",
        " MENU\t\r\nsecond\n\nä",
        "menu\n\nÄ",
        "twice\ntwice\ntwice\nÄ ",
        "MENU",
    ]
    assert to_sorted_tuples(
        drop_common_lines(create_documents_df(spark, texts), min_documents=3)
    ) == [
        (0, "first\n\nÄ", 5, 2),
        (1, "second\n\nä", 4, 1),
        (2, "\nÄ", 3, 1),
        (3, texts[3], 4, 0),
        (4, "", 1, 1),
    ]


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned_df = drop_common_lines(
        create_documents_df(spark, ["}\nfooter", "}\nfooter"]),
        min_documents=2,
        min_length=2,
    )
    assert [row.text for row in cleaned_df.collect()] == ["}", "}"]


def test_edge_case_texts_are_unchanged(spark):
    cleaned_df = drop_common_lines(create_documents_df(spark, EDGE_CASE_TEXTS))
    assert {row.doc_id: row[1:] for row in cleaned_df.collect()} == {
        doc_id: (text, (text or "").count("\n") + 1, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_rows_with_same_id_count_as_one_document(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\nb\na"), (None, "a\nd"), (None, "d")]
    cleaned_df = drop_common_lines(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), min_documents=2
    )
    assert to_sorted_tuples(cleaned_df.select("doc_id", "text")) == to_sorted_tuples(
        [(1, "b"), (1, "b"), (1, "c\nb"), (None, "d"), (None, "d")]
    )


def test_passes_through_extra_columns_with_conflicting_names(spark):
    schema = "positions INT, doc_id BIGINT, text STRING, row STRING, text_hash INT, n_lines STRING, `a.b` INT"
    documents_df = spark.createDataFrame(
        [(7, doc_id, "a", "r", 8, "old", 9) for doc_id in (1, 2)], schema
    )
    cleaned_df = drop_common_lines(documents_df, min_documents=2)
    assert cleaned_df.columns == [*documents_df.columns, "n_dropped"]
    assert to_sorted_tuples(cleaned_df) == [
        (7, 1, "", "r", 8, 1, 9, 1),
        (7, 2, "", "r", 8, 1, 9, 1),
    ]


def test_deduplicates_large_document_without_truncation(spark):
    lines = [f"line {i}" for i in range(100_000)]
    cleaned_df = drop_common_lines(
        create_documents_df(spark, ["\n".join(lines), "\n".join(lines[::2])]),
        min_documents=2,
    )
    assert to_sorted_tuples(cleaned_df.select("doc_id", "text")) == [
        (0, "\n".join(lines[1::2])),
        (1, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents_df(spark, [])).isEmpty()
