"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  For every bit one binary
classifier tells, from the byte n-grams of a text, on which side of the
split its language lies.  The bits of a text are decoded to the codeword
with the smallest weighted loss, so a few wrong bits do not change the
answer, and a text whose two best codewords lie close together is flagged
as ambiguous.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.sampling import sample_by_label
from webstrata.llm.text_arrays import WORD, KINDS, blocks, mix, sums_per_text

NGRAMS = (2, 3, 4)
SLOT_BITS = 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray    # languages x bits, +1 or -1
    weights: np.ndarray      # slots x bits: log-odds of an n-gram for each bit
    reliability: np.ndarray  # bits: how often the bit was right on the training rows


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` classes as rows of +1 and -1.

    Up to seven classes every split into two sides is one bit.  For more,
    bits are drawn at random (always alike) and the draw whose closest pair
    of codewords differs most is kept.
    """
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 7:
        sides = np.arange(1, 1 << (n - 1))
        return np.where(sides >> np.arange(n)[:, None] & 1, 1, -1).astype(np.int8)
    draw, length, best = np.random.default_rng(0), int(np.ceil(10 * np.log2(n))), None
    for _ in range(50):
        code = draw.choice(np.array([-1, 1], np.int8), (n, length))
        apart = min(int((code[a] != code[b]).sum()) for a, b in combinations(range(n), 2))
        if (np.abs(code.sum(0)) < n).all() and (best is None or apart > best[0]):
            best = apart, code
    return best[1]


def _ngram_slots(raw: np.ndarray, offsets: np.ndarray):
    """Yield slots and text numbers of the n-grams of a block, for each length.

    Anything that is not a letter counts as a space, so digits and marks
    carry no sign of a language.
    """
    letters = np.where((KINDS[raw] == WORD) & ~((raw >= 48) & (raw <= 57)), raw, 32).astype(np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in NGRAMS:
        size = len(raw) - n + 1
        if size < 1:
            continue
        code = np.full(size, n, np.uint64)
        for i in range(n):
            code = code << np.uint64(8) | letters[i:i + size]
        # spaces alone say nothing, and no n-gram reaches into the next text
        kept = (text[:size] == text[n - 1:]) & (code != np.uint64(int.from_bytes(bytes([n]) + b" " * n)))
        yield (mix(code[kept]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), text[:size][kept]


def _language_counts(batches):
    """Count the n-grams of each language over the batches of one task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("label").to_pylist()
        for first, raw, offsets in blocks(pc.utf8_lower(batch.column("text"))):
            for slots, text in _ngram_slots(raw, offsets):
                for name in set(names[first:first + len(offsets) - 1]):
                    own = np.array([x == name for x in names[first:first + len(offsets) - 1]])
                    counts.setdefault(name, np.zeros(1 << SLOT_BITS, np.int64))
                    counts[name] += np.bincount(slots[own[text]], minlength=1 << SLOT_BITS)
    if counts:
        yield pa.RecordBatch.from_pydict({"label": list(counts), "counts": [c.tobytes() for c in counts.values()]})


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                       key: str = "doc_id", docs_per_language: int = 4000) -> LanguageModel:
    """Learn n-gram classifiers for the bits of the languages' codewords.

    At most about ``docs_per_language`` documents of each language are read,
    drawn by the hash of ``key``; rows without a text or label are left out.
    No rows give a model without languages.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    sample = (sample_by_label(rows, label, key, docs_per_language)
              .select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")))
    total: dict[str, np.ndarray] = {}
    for row in sample.repartition(8).mapInArrow(_language_counts, "label string, counts binary").collect():
        total[row["label"]] = total.get(row["label"], 0) + np.frombuffer(row["counts"], np.int64)
    languages = sorted(total)
    code = codewords(len(languages))
    if not code.shape[1]:
        return LanguageModel(languages, code, np.zeros((1 << SLOT_BITS, 0), np.float32), np.ones(0))
    counts = np.array([total[x] for x in languages], float) + 0.5
    shares = counts / counts.sum(1, keepdims=True)
    weights = np.stack([np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) for bit in code.T], 1)
    # how surely an average n-gram of each language falls on its own side of a bit
    reliability = ((shares @ weights) * code).clip(1e-3).min(0)
    return LanguageModel(languages, code, weights.astype(np.float32), reliability / reliability.mean())


def decode(evidence: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row of bit evidence.

    Returns its number, its share of the likelihood and whether it is
    hardly nearer than the next.  Ties go to the first language by name.
    """
    margins = evidence[:, None, :] * model.codewords[None]
    losses = (np.logaddexp(0, -margins) * model.reliability).sum(2)
    likely = np.exp(losses.min(1, keepdims=True) - losses)
    score = 1 / likely.sum(1)
    return losses.argmin(1), score, score < 0.5 + 1e-9 if len(model.languages) > 1 else np.zeros(len(score), bool)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row.

    A null text, a text without any letter, and every text if the model has
    no language get ``und`` with score 0.  Columns of ``docs`` that have one
    of these names are replaced.
    """
    result = "struct<lang_pred:string,score:double,ambiguous:boolean>"

    @F.arrow_udf(result)
    def identify(texts: pa.Array) -> pa.Array:
        names = np.array([*model.languages, UNKNOWN], object)
        best = np.full(len(texts), len(model.languages))
        score, ambiguous = np.zeros(len(texts)), np.zeros(len(texts), bool)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        for first, raw, offsets in blocks(pc.utf8_lower(texts) if model.languages else texts.slice(0, 0)):
            here = slice(first, first + len(offsets) - 1)
            evidence = np.zeros((len(offsets) - 1, model.codewords.shape[1]))
            for slots, of in _ngram_slots(raw, offsets):
                evidence += sums_per_text(model.weights[slots], of, len(evidence))
            best[here], score[here], ambiguous[here] = decode(evidence, model)
        best[~lettered] = len(model.languages)
        known = best < len(model.languages)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(ambiguous & known)],
            ["lang_pred", "score", "ambiguous"])

    found = docs.select(*[c for c in docs.columns if c.lower() not in ("lang_pred", "score", "ambiguous")],
                        identify(F.col(text)).alias("_language"))
    return found.select("*", "_language.*").drop("_language")
