"""Test detection of languages and their proportions on synthetic languages with different alphabets."""

import random

import pytest

from reachtally.llm.language_id import detect_language, train_language_profiles
from reachtally.llm.queries import document_languages, read_table
from tests.llm.corpus import make_dataframe, random_text

ALPHABETS = {"aa": "abcdeo", "bb": "eoklmñ", "cc": "stuvwe"}


def make_multilingual_text(seed: int, **word_counts: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        random_text(rng, count, ALPHABETS[lang]) for lang, count in word_counts.items()
    )


CASES = {
    "pure": make_multilingual_text(1, bb=300),
    "upper case": make_multilingual_text(1, bb=300).upper(),
    "mostly numbers": make_multilingual_text(1, bb=8)
    + " 12.34.56.78 +1 (000) 555-0100" * 9,
    "two": make_multilingual_text(2, aa=700, cc=300),
    "three": make_multilingual_text(3, aa=200, bb=500, cc=300),
    "one foreign word": make_multilingual_text(4, aa=200)
    + " stuv "
    + make_multilingual_text(5, aa=200),
    "late majority": make_multilingual_text(6, aa=2_000, cc=150_000),
    "unseen script": "這是一段沒有學過的文字 " * 40,
    "ambiguous": "e",
    "null": None,
    "empty": "",
    "no letter": "12 + 34 ... 🙂",
}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (0, make_multilingual_text(seed, **{lang: 400}), lang)
        for lang in ALPHABETS
        for seed in range(10, 15)
    ]
    rows += [(0, None, "dd"), (0, "", "aa"), (0, CASES["unseen script"], None)]
    profiles = train_language_profiles(make_dataframe(spark, rows))
    assert profiles.languages == tuple(ALPHABETS)
    cases_df = make_dataframe(spark, [(0, text, name) for name, text in CASES.items()])
    return dict(
        cases_df.select("lang", detect_language(spark, "text", profiles)).collect()
    )


@pytest.mark.parametrize(
    ("case", "shares"),
    [
        ("pure", {"bb": 1}),
        ("upper case", {"bb": 1}),
        ("two", {"aa": 0.7, "cc": 0.3}),
        ("three", {"bb": 0.5, "cc": 0.3, "aa": 0.2}),
        ("one foreign word", {"aa": 1}),
        ("late majority", {"cc": 0.99, "aa": 0.01}),
    ],
)
def test_mixture_has_expected_languages_and_proportions(verdicts, case, shares):
    prediction = verdicts[case]
    assert [component.lang for component in prediction.mixture] == list(shares)
    assert dict(prediction.mixture) == pytest.approx(shares, abs=0.03)
    assert prediction.score == pytest.approx(shares[prediction.lang_pred], abs=0.03)
    assert prediction.lang_pred == next(iter(shares))
    assert prediction.accepted


@pytest.mark.parametrize("case", ["null", "empty", "no letter"])
def test_text_without_letters_is_undetermined(verdicts, case):
    assert tuple(verdicts[case]) == ("und", 0.0, False, [])


def test_unseen_script_is_rejected_and_single_letter_has_low_confidence(verdicts):
    unseen = verdicts["unseen script"]
    ambiguous = verdicts["ambiguous"]
    assert unseen.lang_pred in ALPHABETS and unseen.score < 0.01 and not unseen.accepted
    assert ambiguous.accepted and ambiguous.score < 0.9


def test_detection_ignores_numbers(verdicts):
    prediction = verdicts["mostly numbers"]
    assert prediction.accepted and prediction.mixture == [("bb", 1.0)]


def test_language_is_undetermined_without_training_data(spark):
    docs_df = make_dataframe(spark, [(1, "some words", None)])
    prediction = docs_df.select(
        detect_language(spark, "text", train_language_profiles(docs_df))
    ).first()[0]
    assert tuple(prediction) == ("und", 0.0, False, [])


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_profiles(
            make_dataframe(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).filter("held_out")
    predictions = held_out_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(predictions) > 150
    assert (
        sum(row.lang_pred == row.lang for row in predictions) / len(predictions) > 0.97
    )
