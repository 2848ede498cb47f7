import numpy as np

from tests.llm.rows import prose
from webstrata.llm.language import codewords, fit_language_model, identify_languages


def labelled(spark, n=40):
    rows = [(i * 3 + k, prose(i, 30, lang), lang) for i in range(n) for k, lang in enumerate(("en", "de", "fr"))]
    return spark.createDataFrame([*rows, (-1, None, "en"), (-2, "text without a label", None)], "doc_id long, text string, lang string")


def test_unseen_texts_and_odd_rows(spark):
    model = fit_language_model(labelled(spark))
    assert model.languages == ["de", "en", "fr"]
    unseen = [(i, prose(1000 + i, 12, lang), lang) for i, lang in enumerate(("en", "de", "fr") * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 345 !? \n", "und"), (103, prose(5, 60_000, "fr"), "fr"),
           (104, prose(7, 12), "en"), (104, prose(7, 12), "en")]
    docs = spark.createDataFrame([(*r, "mine") for r in unseen + odd], "doc_id long, text string, truth string, score string")
    found = identify_languages(docs, model).collect()
    assert len(found) == len(unseen) + len(odd)
    assert [r for r in found if r.lang_pred != r.truth] == []
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in found)


def test_text_like_no_language_is_ambiguous(spark):
    model = fit_language_model(labelled(spark))
    rows = spark.createDataFrame([(1, prose(1, 4)), (2, "ωψ")], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(rows, model).collect()}
    assert found[2].ambiguous and not found[1].ambiguous and found[2].score < found[1].score


def test_codewords_differ():
    for n in (2, 3, 5, 7, 8, 30):
        code = codewords(n)
        assert len(np.unique(code, axis=0)) == n and (np.abs(code.sum(0)) < n).all()


def test_empty_tables(spark):
    nothing = labelled(spark).limit(0)
    model = fit_language_model(nothing)
    assert {(r.lang_pred, r.score) for r in identify_languages(labelled(spark), model).collect()} == {("und", 0.0)}
    assert identify_languages(nothing, model).count() == 0
