import random
from collections import Counter

import pytest

from webstrata.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, min_letters, min_count, ratio):
    """Every word compared with every other."""
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_letters and n >= min_count}
    forms, out = {}, []
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return sorted(out)


@pytest.mark.parametrize("group_rows", [7, 2048])
def test_equals_comparing_all_words(spark, group_rows):
    draw = random.Random(4)
    words = []
    for i in range(250):
        word = "".join(draw.choices("abcé", k=draw.randint(3, 8)))
        words += [word] * int(draw.paretovariate(0.5) % 5000)
    # a chain of forms, each ten times as frequent as the last, and letters with equal last bits
    words += ["zzzzzz"] * 2 + ["zzzzzy"] * 20 + ["zzzzyy"] * 200 + ["zzzyyy"] * 2000 + ["xa!xxx"] * 3 + ["xaaxxx"] * 3
    words += [None, "", "a"] * 5 + ["q" * 5000] * 2 + ["q" * 5001] * 20 + ["q" * 2500 + "r" + "q" * 2499] * 3
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spelling_variants(frame, 4, 2, 10, group_rows)
    assert sorted(map(tuple, found.collect())) == plain_variants(words, 4, 2, 10)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été l'ÉCOLE x2Y", "w"), (2, None, "w"), (3, "", "w"), (None, "中Ab", "w")], "doc_id long, text string, word string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Été"), (1, "l"), (1, "École"), (1, "x"), (1, "y"), (None, "ab")]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
