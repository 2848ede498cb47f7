"""Token counts of the parts of a document, from one encoding of the whole.

Encoding the parts on their own would count other tokens than training
sees.  Here the whole document is encoded once, the spans of its tokens are
joined with the spans of its parts, and a token that crosses a boundary
goes to one part by a stated rule.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before byte pairs are merged; goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and the bytes in each of its tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    lengths[list(merges.values())] = [len(token) for token in merges]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), lengths


def tokens_per_part(token_bytes: np.ndarray, part_bytes: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens of each part, for a document given by the lengths of both.

    ``first`` gives a token to the part that holds its first byte, ``most`` to
    the part that holds most of its bytes, and to the first of several such.
    """
    ends, edges = np.cumsum(token_bytes), np.cumsum(part_bytes)
    starts = ends - token_bytes
    owner = np.searchsorted(edges, starts, "right")
    if rule == "most":
        for i in np.flatnonzero(ends > edges[owner]) if len(owner) else ():
            last = np.searchsorted(edges, ends[i] - 1, "right")
            held = np.minimum(edges[owner[i]:last + 1], ends[i])
            owner[i] += np.argmax(np.diff(held, prepend=starts[i]))
    return np.bincount(owner, minlength=len(part_bytes))


def part_token_counts(parts: Column, ranks: bytes, rule: str = "most") -> Column:
    """Tokens of each part of a document, as an array in the order of ``parts``.

    ``parts`` is an array of strings that make up the document when joined
    without a separator.  ``ranks`` is the content of a byte-pair rank file.
    The counts add up to the tokens of the whole document.  Null and empty
    parts have no tokens; null parts as a whole give null.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<long>")
    def count(documents: pa.Array) -> pa.Array:
        encoding, lengths = _encoding(ranks)
        found = []
        for document in documents:
            if not document.is_valid:
                found.append(None)
                continue
            own = pc.fill_null(document.values, "")
            size = pc.binary_length(own).to_numpy()
            tokens = encoding.encode_to_numpy("".join(own.to_pylist()), disallowed_special=())
            found.append(tokens_per_part(lengths[tokens], size, rule))
        return pa.array(found, pa.list_(pa.int64()))

    return count(parts)
