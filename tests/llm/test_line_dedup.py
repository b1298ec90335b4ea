"""Tests for deduplicating lines that appear in many documents."""

from emptychair.llm import jobs
from emptychair.llm.line_dedup import drop_frequent_lines
from emptychair.llm.sql import get_query
from tests.llm.samples import documents
from tests.support import assert_rows, assert_same_table, data_folder, run_sql

FOOTER = "Subscribe to our newsletter for more, é!"


def test_frequent_line_is_kept_only_in_last_document(spark):
    assert len(FOOTER) == 40
    texts = {
        1: f"first\n{FOOTER}\n\nlast\n",
        2: f" \t{FOOTER[:-2].upper()}é!\r\n{FOOTER}",
        3: FOOTER,
        4: f"{FOOTER}\n{FOOTER.upper()}",
        9: f"{FOOTER}\nmiddle\n{FOOTER}",
        10: None,
        11: "",
    }
    expected = [
        (1, 5, 1, "first\n\nlast\n"),
        (2, 2, 2, ""),
        (3, 1, 1, ""),
        (4, 2, 1, FOOTER.upper()),
        (9, 3, 0, texts[9]),
        (10, 1, 0, ""),
        (11, 1, 0, ""),
    ]
    assert_rows(drop_frequent_lines(documents(spark, texts)), expected)


def test_keeps_short_lines_and_infrequent_lines(spark):
    texts = {
        doc_id: f"{'é' * 39}\n" + f"{FOOTER}\n" * 3 * (doc_id < 4)
        for doc_id in range(8)
    }
    assert_rows(
        drop_frequent_lines(documents(spark, texts)).select("doc_id", "text"),
        texts.items(),
    )


def test_boilerplate_report_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(folder, get_query("boilerplate_report"))
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(jobs.boilerplate_report(spark, folder), expected)
