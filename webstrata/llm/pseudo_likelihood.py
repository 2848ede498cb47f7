"""Document scores from a masked language model.

A small network sees the words around a gap, two on either side, and
predicts the word in it.  The log-probabilities of all words of a document,
each hidden in turn, add up to its pseudo-log-likelihood: fluent text
scores high, noise and word salad low.

The network's vocabulary holds the most frequent words of the whole corpus;
any other word stands for the words that end like it.  Its probability is
that of its ending in the gap times its share of all words with that ending,
which comes from a table of the counts of every word of the corpus.  The
network's tokens are dealt into
groups: the network predicts the group of a word and then the word within
it, which costs two small choices instead of one large one.  Training passes over all
documents once, in rounds: every task trains a copy of the network on its
own documents, and the copies are averaged after each round.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.sampling import unit_hash
from webstrata.llm.text_arrays import Words, blocks, mix, sums_per_text, words
from webstrata.session import stored

CONTEXT = (-2, -1, 1, 2)
GROUP = 32
TOKENS = GROUP * GROUP
ENDINGS = 256
FREQUENT_WORDS = TOKENS - ENDINGS - 1  # token 0 stands for "outside the text"
COMMON_WORDS = 1 << 16  # counts that every task holds; those of all other words are joined
HIDDEN = 16
BATCH = 4096
ROUNDS = 3
RATE = 0.1
MERGERS = 16


class Network(NamedTuple):
    context: np.ndarray      # places x hidden x tokens
    inner: np.ndarray        # hidden x 1
    groups: np.ndarray       # groups x hidden
    group_bias: np.ndarray   # groups x 1
    members: np.ndarray      # groups x members x hidden
    member_bias: np.ndarray  # members x groups


def new_network() -> Network:
    draw = np.random.default_rng(0)
    return Network(*(x.astype(np.float32) for x in (
        draw.normal(0, 0.3, (len(CONTEXT), HIDDEN, TOKENS)), np.zeros((HIDDEN, 1)),
        draw.normal(0, 0.1, (GROUP, HIDDEN)), np.zeros((GROUP, 1)),
        draw.normal(0, 0.1, (GROUP, GROUP, HIDDEN)), np.zeros((GROUP, GROUP)))))


def _endings(raw: np.ndarray, found: Words) -> np.ndarray:
    """Class of each word by its last two bytes."""
    last = found.start + found.length - 1
    ending = raw[last].astype(np.uint64) << np.uint64(8) | raw[np.maximum(last - 1, found.start)]
    return ((mix(ending + np.uint64(1)) >> np.uint64(32)) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches):
    """Count the words of each block of texts."""
    for batch in batches:
        for _, raw, offsets in blocks(pc.utf8_lower(batch.column("text"))):
            found = words(raw, offsets)
            code, first, n = np.unique(found.code, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": code.view(np.int64), "ending": _endings(raw, found)[first], "n": n})


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the documents: its ``code``, the class of its ``ending`` and how often it occurs (``n``)."""
    counts = docs.select(F.col(text).alias("text")).mapInArrow(_count_words, "code long, ending long, n long")
    return stored(counts.groupBy("code", "ending").agg(F.sum("n").alias("n")), "word-counts")


def most_frequent(counts: DataFrame) -> np.ndarray:
    """Sorted codes of the words with the highest counts; ties go to the smaller code."""
    top = counts.orderBy(F.desc("n"), "code").limit(FREQUENT_WORDS).collect()
    return np.sort(np.array([r["code"] for r in top], np.int64).view(np.uint64))


def frequent_words(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Sorted codes of the most frequent words of all documents; ties go to the smaller code."""
    return most_frequent(word_counts(docs, text))


def _tokens(raw: np.ndarray, found: Words, frequent: np.ndarray) -> np.ndarray:
    token = 1 + FREQUENT_WORDS + _endings(raw, found)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, found.code), len(frequent) - 1)
        token = np.where(frequent[at] == found.code, 1 + at, token)
    return token


def tokens(raw: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token of every word of a block, and the text it belongs to."""
    found = words(raw, offsets)
    return _tokens(raw, found, frequent), found.text


def neighbours(token: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Tokens around each word (places x words); 0 beyond either end of its text."""
    out = np.zeros((len(CONTEXT), len(token)), np.int64)
    for row, shift in zip(out, CONTEXT):
        k = abs(shift)
        same = text[k:] == text[:-k]
        if shift < 0:
            row[k:] = token[:-k] * same
        else:
            row[:-k] = token[k:] * same
    return out


def _log_shares(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(0)
    return logits - np.log(np.exp(logits).sum(0))


def _groups(token: np.ndarray) -> list[tuple[int, slice]]:
    """Each group among tokens in ascending order, and where it lies."""
    edges = np.searchsorted(token, np.arange(0, TOKENS + 1, GROUP))
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


def predict(net: Network, around: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden layer, log-probabilities of the groups, and those of the members of each token's own group.

    Each has one column for every token; ``token`` is in ascending order.
    """
    hidden = np.tanh(sum((places.take(row, 1) for places, row in zip(net.context, around)), net.inner))
    members = net.member_bias.take(token // GROUP, 1)
    for own, at in _groups(token):
        members[:, at] += net.members[own] @ hidden[:, at]
    return hidden, _log_shares(net.groups @ hidden + net.group_bias), _log_shares(members)


def train(net: Network, squares: Network, around: np.ndarray, token: np.ndarray) -> None:
    """One step of gradient descent, in place, with a rate for each parameter."""
    order = np.argsort(token)
    around, token = around[:, order], token[order]
    hidden, groups, members = predict(net, around, token)
    slopes = [np.exp(groups), np.exp(members)]
    for slope, chosen in zip(slopes, (token // GROUP, token % GROUP)):
        slope[chosen, np.arange(len(token))] -= 1
        slope /= len(token)
    by_group, by_member = slopes
    inner = net.groups.T @ by_group
    own, own_bias = np.zeros_like(net.members), np.zeros_like(net.member_bias)
    for i, at in _groups(token):
        inner[:, at] += net.members[i].T @ by_member[:, at]
        own[i] = by_member[:, at] @ hidden[:, at].T
        own_bias[:, i] = by_member[:, at].sum(1)
    inner *= 1 - hidden ** 2
    context = np.array([[np.bincount(row, slope, TOKENS) for slope in inner] for row in around], np.float32)
    gradients = (context, inner.sum(1, keepdims=True), by_group @ hidden.T, by_group.sum(1, keepdims=True), own, own_bias)
    for weights, square, gradient in zip(net, squares, gradients):
        square += gradient ** 2
        weights -= RATE * gradient / np.sqrt(square + 1e-8)


def log_likelihoods(net: Network, around: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Log-probability of each token in its gap."""
    order = np.argsort(token)
    own, rows, out = token[order], np.arange(len(token)), np.empty(len(token))
    _, groups, members = predict(net, around[:, order], own)
    out[order] = groups[own // GROUP, rows] + members[own % GROUP, rows]
    return out


def _train_copy(start: Network, frequent: np.ndarray):
    """Train a copy of the network on the documents of a task."""
    def run(batches):
        net, squares = Network(*(x.copy() for x in start)), Network(*(np.zeros_like(x) for x in start))
        seen = 0
        for batch in batches:
            for _, raw, offsets in blocks(pc.utf8_lower(batch.column("text"))):
                token, text = tokens(raw, offsets, frequent)
                around = neighbours(token, text)
                for i in range(0, len(token), BATCH):
                    train(net, squares, around[:, i:i + BATCH], token[i:i + BATCH])
                seen += len(token)
        if seen:
            yield _copy(net, seen)
    return run


def _copy(net: Network, seen: int) -> pa.RecordBatch:
    flat = np.concatenate([x.ravel() for x in net]).astype(np.float32)
    return pa.RecordBatch.from_pydict({"weights": [flat.tobytes()], "seen": [seen]})


def _merge(copies) -> tuple[np.ndarray, int]:
    """Average of flat copies, by the words that each has seen."""
    total, words_seen = 0.0, 0
    for weights, seen in copies:
        total = total + np.frombuffer(weights, np.float32).astype(float) * seen
        words_seen += seen
    return total / max(1, words_seen), words_seen


def _merge_batches(batches):
    merged, seen = _merge(chain.from_iterable(zip(b.column("weights").to_pylist(), b.column("seen").to_pylist()) for b in batches))
    if seen:
        yield pa.RecordBatch.from_pydict({"weights": [merged.astype(np.float32).tobytes()], "seen": [seen]})


def fit_network(docs: DataFrame, frequent: np.ndarray, text: str = "text", key: str = "doc_id") -> Network:
    """Train on every document once; each round takes the documents whose key hashes to it.

    The copies of all tasks are first averaged in ``MERGERS`` tasks, so the
    driver gets that many whatever the size of the corpus.
    """
    net, copies = new_network(), "weights binary, seen long"
    turn = F.floor(unit_hash(key, seed=5) * ROUNDS)
    for i in range(ROUNDS):
        trained = docs.where(turn == i).select(F.col(text).alias("text")).mapInArrow(_train_copy(net, frequent), copies)
        merged, seen = _merge(trained.repartition(MERGERS).mapInArrow(_merge_batches, copies).collect())
        if seen:
            ends = np.cumsum([x.size for x in net])[:-1]
            net = Network(*(part.astype(np.float32).reshape(x.shape) for part, x in zip(np.split(merged, ends), net)))
    return net


def _rare_words(code: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text with their counts, and how many each text has."""
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return code[first].view(np.int64), np.diff(first, append=len(code)), np.bincount(text[first], minlength=n_texts)


def score_documents(docs: DataFrame, net: Network, frequent: np.ndarray, text: str = "text",
                    counts: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``log_likelihood``, the summed log-probabilities of all words.

    ``counts`` are the ``word_counts`` of the corpus, by default those of
    ``docs``; a word that they lack counts as one that occurs once.  A null
    text, or one without words, has 0 for both.  ``keep`` names the columns of
    ``docs`` to return, by default all; those with these names are replaced.
    """
    counts = word_counts(docs, text) if counts is None else counts
    rare = counts.where(~F.col("code").isin(frequent.view(np.int64).tolist()))
    of_ending = np.zeros(ENDINGS)
    for ending, n in rare.groupBy("ending").agg(F.sum("n")).collect():
        of_ending[ending] = np.log(n)
    less = np.concatenate([np.zeros(1 + FREQUENT_WORDS), of_ending])
    # the logarithm of a count of 1 is 0, so only repeated words have to meet their counts
    repeated = rare.where("n > 1")
    common = repeated.orderBy(F.desc("n"), "code").limit(COMMON_WORDS).select("code", F.log("n").alias("log_n")).toPandas().sort_values("code")
    common_codes, common_logs = common["code"].to_numpy(np.int64), common["log_n"].to_numpy(float)

    @F.arrow_udf("struct<n_words:long,log_likelihood:double,codes:array<long>,times:array<int>>")
    def score(texts: pa.Array) -> pa.Array:
        n_words, total, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        codes, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, raw, offsets in blocks(pc.utf8_lower(texts)):
            found = words(raw, offsets)
            token, of = _tokens(raw, found, frequent), found.text
            around, logs = neighbours(token, of), np.empty(len(token))
            for i in range(0, len(token), BATCH):
                logs[i:i + BATCH] = log_likelihoods(net, around[:, i:i + BATCH], token[i:i + BATCH])
            here = slice(first, first + len(offsets) - 1)
            n_words[here] = np.bincount(of, minlength=len(offsets) - 1)
            total[here] = sums_per_text(logs - less[token], of, len(offsets) - 1)
            seldom = np.flatnonzero(token > FREQUENT_WORDS)
            if len(common_codes):
                code = found.code[seldom].view(np.int64)
                at = np.minimum(np.searchsorted(common_codes, code), len(common_codes) - 1)
                known = common_codes[at] == code
                total[here] += sums_per_text(common_logs[at[known]], of[seldom[known]], len(offsets) - 1)
                seldom = seldom[~known]
            code, n, sizes[here] = _rare_words(found.code[seldom], of[seldom], len(offsets) - 1)
            codes.append(code)
            times.append(n)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), t)) for x, t in ((codes, pa.int64()), (times, pa.int32()))]
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(total), *lists], ["n_words", "log_likelihood", "codes", "times"])

    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "log_likelihood")]
    scored = stored(docs.select(*kept, score(F.col(text)).alias("_score"), F.monotonically_increasing_id().alias("_row")), "word-scores")
    own = scored.select("_row", F.explode(F.arrays_zip("_score.codes", "_score.times")).alias("w")).select("_row", "w.codes", "w.times")
    gained = (own.join(repeated.select("code", F.log("n").alias("log_n")), F.col("codes") == F.col("code"))
              .groupBy("_row").agg(F.sum(F.col("times") * F.col("log_n")).alias("_gained")))
    return (scored.join(gained, "_row", "left")
            .select(*kept, "_score.n_words", (F.col("_score.log_likelihood") + F.coalesce("_gained", F.lit(0.0))).alias("log_likelihood")))
