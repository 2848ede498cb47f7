import os

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import prose
from webstrata.llm.token_counts import _encoding, part_token_counts


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def plain_counts(parts, ranks, rule):
    """Ask for every token how many of its bytes each part holds."""
    encoding, _ = _encoding(ranks)
    owner = [i for i, p in enumerate(parts) for _ in (p or "").encode()]
    counts, at = [0] * len(parts), 0
    for token in encoding.encode_ordinary("".join(p or "" for p in parts)):
        own = owner[at:at + len(encoding.decode_single_token_bytes(token))]
        at += len(own)
        counts[own[0] if rule == "first" else max(sorted(set(own)), key=own.count)] += 1
    return counts


@pytest.mark.parametrize("rule", ["first", "most"])
def test_equals_a_plain_build(spark, ranks, rule):
    documents = [["un", "believ", "able str", "awberries"], ["", None, "a", ""], [], [None], ["né", "e à l’é", "té 🙂", "🙂"],
                 ["a", "b", "c", "d", "efghij"], ["<|endoftext|>", " the"], [prose(1, 20_000), prose(2, 5)], ["x\n", "\n", "\n y"]]
    frame = spark.createDataFrame(list(enumerate(documents)), "id long, parts array<string>")
    found = frame.select("id", part_token_counts(F.col("parts"), ranks, rule).alias("n")).orderBy("id").collect()
    assert [r.n for r in found] == [plain_counts(d, ranks, rule) for d in documents]


def test_null_documents_and_unknown_rules(spark, ranks):
    frame = spark.createDataFrame([(None,)], "parts array<string>")
    assert frame.select(part_token_counts(F.col("parts"), ranks)).first()[0] is None
    assert frame.limit(0).select(part_token_counts(F.col("parts"), ranks)).count() == 0
    with pytest.raises(ValueError):
        part_token_counts(F.col("parts"), ranks, "half")
