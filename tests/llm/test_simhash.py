import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import prose
from webstrata.llm.simhash import clusters, near_duplicate_groups, near_links


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    """SimHash word for word, bit by bit."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + size]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - size + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int) -> list[int]:
    """Smallest index reachable from each fingerprint."""
    out = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(out[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= max_bits)
            changed, out[i] = changed or least < out[i], min(least, out[i])
    return out


def test_groups_equal_a_plain_build(spark):
    texts = [prose(i, 200) for i in range(20)]
    texts += [t + " end" for t in texts[:8]] + [t.upper() for t in texts[:3]] + [texts[0] + " one two"]
    texts += ["", None, " \t\n", "one", "ONE", "one two three", "a b Été", prose(99, 40_000), prose(99, 40_000) + " x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = near_duplicate_groups(docs).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.bits % (1 << 64) for r in found] == prints
    assert [r.component_id for r in found] == plain_components(prints, 4)


def test_large_groups_lose_no_link(spark):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 6)
    flips = [sum(1 << int(b) for b in draw.choice(63, draw.integers(0, 6), replace=False)) for _ in range(300)]
    prints = sorted({int(centres[i % 6]) ^ f for i, f in enumerate(flips)})
    frame = spark.createDataFrame(list(enumerate(prints)), "node long, bits long")
    for group_rows in (7, 4096):
        links = [tuple(r) for r in near_links(frame, 4, group_rows).collect()]
        label = list(range(len(prints)))
        for _ in prints:
            before = label.copy()
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
            if before == label:
                break
        assert label == plain_components(prints, 4)


def test_clusters_follow_chains():
    chain = np.array([0, 0b1111, 0b11111111, 1 << 60], np.uint64)
    assert clusters(chain, 4).tolist() == [0, 0, 0, 0]
    assert clusters(chain, 3).tolist() == [0, 1, 2, 0]


def test_repeated_and_missing_keys(spark):
    same = prose(3, 50)
    docs = spark.createDataFrame([(5, same), (5, same), (None, same), (None, prose(4, 50)), (2, prose(9, 50))], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(5, 5), (5, 5), (None, 5), (None, None), (2, 2)], key=str)
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0
