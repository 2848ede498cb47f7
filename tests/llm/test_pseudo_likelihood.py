import random

import numpy as np
import pytest

from tests.llm.rows import prose
from webstrata.llm import pseudo_likelihood
from webstrata.llm.pseudo_likelihood import CONTEXT, GROUP, fit_network, frequent_words, neighbours, new_network, score_documents, tokens


def sentences(seed: int, n: int) -> str:
    """Invented text with a fixed order of word kinds."""
    draw = random.Random(seed)
    return " ".join(" ".join(draw.choice(x) for x in (["the", "a"], ["dog", "cat", "bird"], ["sees", "hears"], ["some", "no"], ["food", "rain"], ["."]))
                    for _ in range(n))


def shuffled(text: str) -> str:
    words = text.split()
    random.Random(0).shuffle(words)
    return " ".join(words)


def test_order_of_words_counts(spark):
    docs = spark.createDataFrame([(i, sentences(i, 200)) for i in range(60)], "doc_id long, text string")
    frequent = frequent_words(docs)
    net = fit_network(docs, frequent)
    unseen = [(i, sentences(1000 + i, 20)) for i in range(10)]
    rows = spark.createDataFrame(unseen + [(-1 - i, shuffled(t)) for i, t in unseen], "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood / r.n_words for r in score_documents(rows, net, frequent).collect()}
    assert min(scores[i] for i in range(10)) > max(scores[-1 - i] for i in range(10)) + 0.5


def test_score_is_the_sum_over_all_words(spark):
    texts = [None, "", " \n", "one", prose(1, 7), prose(2, 9000), prose(1, 7)]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    frequent, net = frequent_words(docs), new_network()
    found = score_documents(docs, net, frequent).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        raw = np.frombuffer((text or "").lower().encode(), np.uint8)
        own = tokens(raw, np.array([0, len(raw)]), frequent)[0]
        total = 0.0
        for i, token in enumerate(own):
            hidden = net.inner[:, 0].astype(float)
            for k, shift in enumerate(CONTEXT):
                hidden = hidden + net.context[k, :, own[i + shift] if 0 <= i + shift < len(own) else 0]
            hidden, (group, member) = np.tanh(hidden), divmod(token, GROUP)
            for weights, bias, chosen in ((net.groups, net.group_bias[:, 0], group), (net.members[group], net.member_bias[:, group], member)):
                logits = weights @ hidden + bias
                total += logits[chosen] - np.log(np.exp(logits).sum())
        assert row.n_words == len(own) and row.log_likelihood == pytest.approx(total, rel=1e-4)


@pytest.mark.parametrize("common", [0, 1, 1 << 16])
def test_rare_words_have_probabilities_of_their_own(spark, monkeypatch, common):
    """Invented words with one ending: each has its share of the ending's probability."""
    monkeypatch.setattr(pseudo_likelihood, "most_frequent", lambda counts: np.empty(0, np.uint64))
    monkeypatch.setattr(pseudo_likelihood, "COMMON_WORDS", common)
    docs = spark.createDataFrame([(1, "maxing"), (1, "maxing"), (None, "maxing"), (2, "qzxing"), (3, "maxing qzxing maxing")], "doc_id long, text string")
    frequent, net = pseudo_likelihood.frequent_words(docs), new_network()
    scored = score_documents(docs.unionByName(spark.createDataFrame([(4, "newing")], docs.schema)), net, frequent, counts=pseudo_likelihood.word_counts(docs))
    found = {r.text: r.log_likelihood for r in scored.collect()}
    assert scored.count() == 6
    assert found["maxing"] - found["qzxing"] == pytest.approx(np.log(5 / 2))
    assert found["newing"] == pytest.approx(found["qzxing"] - np.log(2))
    token = tokens(np.frombuffer(b"maxing", np.uint8), np.array([0, 6]), frequent)[0]
    of_ending = pseudo_likelihood.log_likelihoods(net, np.zeros((4, 1), int), token)[0]
    assert found["maxing"] == pytest.approx(of_ending + np.log(5 / 7))


def test_neighbours_stay_within_their_text():
    around = neighbours(np.array([1, 2, 3, 4]), np.array([0, 0, 1, 1]))
    assert around.tolist() == [[0, 0, 0, 0], [0, 1, 0, 3], [2, 0, 4, 0], [0, 0, 0, 0]]
    assert neighbours(np.array([5]), np.array([0])).tolist() == [[0]] * 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    frequent = frequent_words(docs)
    assert len(frequent) == 0 and score_documents(docs, fit_network(docs, frequent), frequent).count() == 0


def test_only_the_wanted_columns_are_passed_on(spark):
    docs = spark.createDataFrame([(1, prose(1, 50), "x")], "doc_id long, text string, n_words string")
    frequent = frequent_words(docs)
    assert score_documents(docs, fit_network(docs, frequent), frequent, keep=["doc_id"]).columns == ["doc_id", "n_words", "log_likelihood"]
