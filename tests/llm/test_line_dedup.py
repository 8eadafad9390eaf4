"""Tests for line deduplication against a brute-force reference implementation."""

from __future__ import annotations

from collections import defaultdict

from churnhouse.llm import queries
from churnhouse.llm.line_dedup import drop_common_lines
from tests.comparing import assert_same_rows, executed_plan
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    random_text,
    run_reference_query,
    to_sorted_tuples,
    with_conflicting_columns,
)

FOOTER = "Thank you for reading this page"


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_common_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb"),
        (2, f" \t{FOOTER.upper()}\r"),
        (3, f"{FOOTER}\nc\n{FOOTER}"),
        (4, "d"),
    ]
    assert to_sorted_tuples(drop_common_lines(documents(spark, rows))) == [
        (1, "a\nb", 3, 1),
        (2, "", 1, 1),
        (3, f"{FOOTER}\nc\n{FOOTER}", 3, 0),
        (4, "d", 1, 0),
    ]


def test_thresholds_and_edge_cases_match_reference(spark):
    boundary_lines = ["é" * 19, "é" * 20, " " * 5 + "x" * 19, "\u00a0" + FOOTER]
    rows = edge_case_rows() + [
        (100 + n, "\n".join([*boundary_lines, FOOTER, random_text(n, 8), ""]))
        for n in range(300)
    ]
    rows += [
        (1000, "É" * 20),
        (1001, "only twice, in two documents\n" * 3),
        (1002, "only twice, in two documents"),
    ]
    rows += [
        (100, FOOTER),
        (100, FOOTER),
        (None, f"{FOOTER}\nonly twice, in two documents"),
    ]
    rows += [
        (
            41,
            "\n".join(
                FOOTER if n % 2 else f"line {n} of a very long document"
                for n in range(40_000)
            ),
        )
    ]
    assert to_sorted_tuples(
        drop_common_lines(documents(spark, rows))
    ) == to_sorted_tuples(reference_line_dedup(rows))


def test_preserves_extra_columns_with_conflicting_names(spark):
    column_names = "row_key dropped_positions reassembled line position text_hash salt keeper n_lines"
    deduplicated_df = drop_common_lines(
        with_conflicting_columns(
            documents(spark, [(n, FOOTER) for n in range(3)]), column_names
        )
    )
    row = deduplicated_df.filter("doc_id = 0").first().asDict()
    assert row == {name: name for name in column_names.split()} | {
        "doc_id": 0,
        "text": "",
        "n_lines": 1,
        "n_dropped": 1,
    }
    assert "Python" not in executed_plan(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.line_dedup(spark, sample_dir),
        run_reference_query("line_dedup", sample_dir),
    )
