"""What the jobs over whole tables return: folds, digests, whole-number vectors and lengths."""

import zlib

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.rows import prose
from webstrata.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small invented corpus."""
    out = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, prose(i, 40, ("en", "de")[i % 2]) if i % 4 < 2 else f"BUY {i}!!! " * 9, ("en", "de")[i % 2]) for i in range(240)]
    docs += [(900, None, "en"), (901, "", None), (902, docs[0][1], "en"), (903, "12 34", "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(240)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=4).astype(np.float32).tolist()) for i in range(120)] + [(150, None), (200, [float("nan")] * 4)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{out}/embeddings.parquet")
    spark.createDataFrame([(1, "u", f"<article><p>{prose(1, 40)} 🙂</p></article>"), (2, "v", None)], "page_id long, url string, html string").write.parquet(f"{out}/pages.parquet")
    return out


def in_fold(doc_id, n, which):
    return zlib.crc32(str(doc_id).encode()) % n == which


def test_languages_and_quality_of_held_out_documents(spark, folder):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == 244 and all(r.held_out == in_fold(i, 4, 2) and 0 <= r.score <= 1 for i, r in found.items())
    own = [i for i in range(240) if i % 4 < 2 and found[i].held_out]
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in own) and own
    assert {found[i].lang_pred for i in (900, 901, 903)} == {"und"}
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(found) == 244 and all(r.held_out == in_fold(i, 5, 0) and r.predicted == (r.score >= 0.3) for i, r in found.items())
    assert all(found[i].predicted == (i % 4 < 2) for i in range(240) if found[i].held_out)


def test_fingerprints_equal_counting_bits(spark, folder):
    found = {r.doc_id: r for r in queries.document_near_duplicates(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        words = (r.text or "").lower().split()
        hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[r.doc_id].fingerprint == f"{bits:016x}"
    assert found[902].component_id == found[0].component_id == 0 and found[900].component_id == found[901].component_id


def test_scores_of_whole_number_vectors(spark, folder):
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 120").collect()}
    expected = []
    for q in (0, 50, 100):
        best = sorted((-int(v @ rows[q]), i) for i, v in rows.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == expected


def test_lengths_of_main_texts(spark, folder):
    found = {r.page_id: r for r in queries.page_main_texts(spark, folder).collect()}
    assert found[1].text == prose(1, 40) + " 🙂" and found[1].n_chars == len(found[1].text) and (found[2].text, found[2].n_chars) == ("", 0)
