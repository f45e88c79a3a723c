"""Language identification tests. Each synthetic language is a random vocabulary."""

import random

import pytest

from spendlens.llm import queries
from spendlens.llm.language import fit_dictionaries, identify_languages
from spendlens.llm.recipe import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LANGUAGE_VOCABULARIES = {
    "aa": generate_text(200, 1).split(),
    "bb": generate_text(200, 2).split(),
    "cc": generate_text(200, 3, "абвгдежзик").split(),
}


def speech(lang: str, num_words: int, seed: int = 0) -> str:
    return " ".join(
        random.Random(seed).choices(LANGUAGE_VOCABULARIES[lang], k=num_words)
    )


def make_training_docs(spark):
    return make_documents(
        spark,
        [
            (n, speech(lang, 80, n), lang)
            for lang in LANGUAGE_VOCABULARIES
            for n in range(1, 21)
        ],
        "lang",
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    edge_case_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, None, "dd"), (2, "123", "dd")], "lang"
    )
    return fit_dictionaries(
        with_clashing_columns(make_training_docs(spark).union(edge_case_df))
    )


def collect_language_predictions(docs_df, dictionaries, **options) -> dict:
    return {
        row.doc_id: (row.best_lang, row.language)
        for row in identify_languages(docs_df, dictionaries, **options).collect()
    }


def test_prediction_uses_full_text(spark, dictionaries):
    rows = [
        (1, speech("aa", 8)),
        (2, speech("cc", 8).upper()),
        (3, f"{speech('aa', 5000)} {speech('bb', 200_000)}"),
    ]
    assert set(dictionaries) == set(LANGUAGE_VOCABULARIES)
    assert collect_language_predictions(make_documents(spark, rows), dictionaries) == {
        1: ("aa", "aa"),
        2: ("cc", "cc"),
        3: ("bb", "bb"),
    }


def test_low_margin_prediction_is_undetermined(spark, dictionaries):
    rows = [(1, f"{speech('aa', 3000)} {speech('bb', 3000)}"), (2, "未知的文字")]
    predictions = collect_language_predictions(
        make_documents(spark, rows), dictionaries, min_margin=0.05
    )
    assert predictions[1][0] in ("aa", "bb") and predictions[1][1] == "und"
    assert predictions[2] == ("aa", "und")


def test_handles_edge_cases_and_clashing_columns(spark, dictionaries):
    docs_df = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (905, "12 + ½ 🙂")])
    )
    rows = identify_languages(
        docs_df.withColumn("margin", docs_df.text), dictionaries
    ).collect()
    assert_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in rows if row.best_lang == "und"} == {
        901,
        902,
        903,
        905,
    }
    assert all(0 <= row.margin <= 1 for row in rows)


def test_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    docs_df = make_training_docs(spark)
    fitted = fit_dictionaries(docs_df, chars_per_row=100, max_sample_rows=12)
    assert fitted == fit_dictionaries(
        docs_df.union(docs_df).repartition(5), rows_per_language=4, chars_per_row=100
    )
    assert all(390 < len(content.decode()) < 404 for content in fitted.values())


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    docs_df = make_documents(spark, [(1, speech("aa", 20)), (2, speech("cc", 20))])
    empty_df = make_documents(spark, [], "lang")
    assert collect_language_predictions(docs_df, {"aa": dictionaries["aa"]}) == {
        1: ("aa", "aa"),
        2: ("aa", "und"),
    }
    assert set(
        collect_language_predictions(docs_df, fit_dictionaries(empty_df)).values()
    ) == {("und", "und")}
    assert collect_language_predictions(empty_df, dictionaries) == {}


def test_report_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report_df = queries.predicted_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in report_df.filter("held_out").collect()
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
