"""Edge cases for every operator and stage: nulls, duplicates, long texts, column name conflicts and empty input."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from emptychair.llm.corpus import Corpus
from emptychair.llm.credentials import find_credentials
from emptychair.llm.decontamination import flag_contaminated
from emptychair.llm.jaccard_join import jaccard_classes
from emptychair.llm.language_model import score_with_ngrams
from emptychair.llm.line_dedup import drop_frequent_lines
from emptychair.llm.mixing import temperature_mix
from emptychair.llm.quality_classifier import score_quality, train_quality_model
from emptychair.llm.quality_rules import apply_rules, learn_rules
from emptychair.llm.suffix_dedup import remove_repeated_spans
from emptychair.llm.token_store import write_tokens
from emptychair.operators.frames import create_local_table
from emptychair.sources.tables import read_table
from emptychair.workspace import scratch_folder, scratch_space, shared_folder
from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows, data_folder

_CONFLICTING_COLUMNS = "size high low line lines position start end score tokens block weight held_out label found kept count"
ROWS = [
    *[(doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(20, "twice the same", "en", "a", 14)] * 2,
    (21, "one id", "en", "a", 6),
    (21, "two texts", "en", "a", 9),
    (None, "no id", "en", "a", 5),
    (22, TextGenerator(11).prose(70_000), "en", None, 0),
    (23, "x" * 20_000, "en", None, 0),
]
IDS = [row[0] for row in ROWS]


def sample(docs, table_name):
    return read_table(docs.sparkSession, data_folder("sf0.001"), table_name)


PER_ID_OPERATORS = {
    "jaccard": jaccard_classes,
    "lines": drop_frequent_lines,
    "credentials": find_credentials,
    "mixing": lambda docs: temperature_mix(docs, evenness=0),
    "language_model": score_with_ngrams,
    "decontamination": lambda docs: flag_contaminated(docs, sample(docs, "benchmark")),
    "spans": remove_repeated_spans,
}
PER_ROW_OPERATORS = {
    "tokens": lambda docs: write_tokens(
        docs, scratch_folder(docs.sparkSession)
    ).documents(),
    "classifier": lambda docs: score_quality(
        docs, train_quality_model(docs, sample(docs, "labels"))
    ),
    "rules": lambda docs: apply_rules(docs, learn_rules(docs, sample(docs, "labels"))),
}


@pytest.fixture(scope="module")
def odd(spark):
    df = create_local_table(
        spark,
        ROWS,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.withColumns({name: lit("clash") for name in _CONFLICTING_COLUMNS.split()})


def test_corpus_keeps_max_text_per_doc_id(odd):
    assert_rows(
        Corpus.of(odd.filter("source = 'a'")).rows,
        [(20, "twice the same"), (21, "two texts")],
    )


@pytest.mark.parametrize("name", [*PER_ID_OPERATORS, *PER_ROW_OPERATORS])
def test_operator_handles_edge_cases_and_empty_input_without_leaking_scratch_files(
    spark, odd, name
):
    def list_files():
        return {
            path for path in Path(shared_folder(spark)).rglob("*") if path.is_file()
        }

    operator = {**PER_ID_OPERATORS, **PER_ROW_OPERATORS}[name]
    files_before = list_files()
    with scratch_space(spark):
        result = operator(odd)
        empty_result = operator(odd.limit(0))
        assert_rows(
            [row[:1] for row in result.collect()],
            zip(IDS if name in PER_ROW_OPERATORS else set(IDS) - {None}),
        )
        assert empty_result.dtypes == result.dtypes and not empty_result.collect()
    assert list_files() <= files_before
