"""Tests for language identification, using synthetic languages."""

import pytest

from tests.llm.support import SYLLABLES, values_by_doc_id, generate_text
from tieout.llm import language

LABELLED_SCHEMA = "text string, lang string"
TO_CYRILLIC = str.maketrans("kaiutonmrs", "каиутонмрс")


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (generate_text(seed, 20 + seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    cyrillic_rows = [
        (generate_text(seed, 50).translate(TO_CYRILLIC), "aa") for seed in range(40)
    ]
    edge_cases = [
        (None, "aa"),
        ("123", "digits"),
        (generate_text(0, 50, "bb"), None),
        *[rows[0]] * 200,
    ]
    return language.fit_language_model(
        frame(LABELLED_SCHEMA, *rows, *cyrillic_rows, *edge_cases)
    )


def test_identifies_unseen_texts_of_any_length_and_script(model, numbered):
    cases = [
        (generate_text(-size, size, lang), lang)
        for lang in SYLLABLES
        for size in (3, 10, 300, 10**5)
    ]
    cases += [
        (generate_text(-1, 30).translate(TO_CYRILLIC), "aa"),
        (generate_text(-2, 30, "cc").upper(), "cc"),
    ]
    predictions = language.identify_languages(
        numbered([text for text, _ in cases]), model
    )
    rows = sorted(predictions.drop("text").collect())
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in rows)
    # A language's second script can only score this high if it has its own centroid.
    assert rows[-2].score > 0.75
    assert set(model.languages) == set(SYLLABLES)


def test_prediction_uses_full_text(model, numbered):
    docs = numbered([f"{generate_text(1, 500, 'bb')} {generate_text(1, 50_000, 'cc')}"])
    assert values_by_doc_id(language.identify_languages(docs, model), "lang_pred") == [
        "cc"
    ]


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    model, numbered
):
    no_letters = [None, "", " 12 +\n", "\u0301"]
    unknown = ["日本語の文章です" * 9, "pyxwd fjyp dwyxq " * 9]
    rows = sorted(
        language.identify_languages(numbered(no_letters + unknown), model).collect()
    )
    assert [tuple(row[2:]) for row in rows[:4]] == [("und", 0.0, True)] * 4
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows[4:])


def test_handles_duplicates_and_column_name_collisions(model, frame):
    schema = "doc_id long, text string, score string, rejected boolean"
    valid_row = (None, generate_text(7, 40), "own", True)
    docs = frame(schema, valid_row, valid_row, (1, None, None, False))
    assert list(map(tuple, language.drop_rejected(docs, model).collect())) == [
        valid_row,
        valid_row,
    ]
    assert language.identify_languages(docs, model).columns == [
        *docs.columns,
        "lang_pred",
    ]
    assert language.identify_languages(frame(schema), model).collect() == []


def test_empty_model_rejects_only_texts_without_letters(frame, numbered):
    empty_model = language.fit_language_model(frame(LABELLED_SCHEMA))
    rows = sorted(
        language.identify_languages(numbered(["abc", "1"]), empty_model).collect()
    )
    assert [tuple(row[2:]) for row in rows] == [("und", 0.0, False), ("und", 0.0, True)]


def test_breaks_ties_alphabetically(frame, numbered):
    tied_model = language.fit_language_model(
        frame(LABELLED_SCHEMA, ("same", "zz"), ("same", "yy"))
    )
    assert values_by_doc_id(
        language.identify_languages(numbered(["same"]), tied_model), "lang_pred"
    ) == ["yy"]


def test_fit_raises_on_too_many_languages(frame):
    with pytest.raises(ValueError, match="at most 256 languages"):
        language.fit_language_model(
            frame(LABELLED_SCHEMA, *[("a", str(n)) for n in range(257)])
        )
