"""HTML head fields: title, description, publisher, published date.

Tags are found with JVM regular expressions, so page bodies never leave
the JVM; only the short extracted values pass through one Arrow-batched
Python function that decodes HTML entities (the standard library's HTML5
table) and collapses white space.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
# a quoted value may hold any character, '>' and '=' included
_META = r"""(?is)<meta\b(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_ATTRIBUTE = r"""(?is)([^\s=>/"']+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)"""


def _attr(tag: Column, name: str) -> Column:
    """Value of the first attribute ``name`` in a tag, without its quotes; '' if absent."""
    names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 1), F.lower)
    values = F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 2)
    value = F.get(values, (F.array_position(names, name) - 1).cast("int"))
    return F.coalesce(F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2"), F.lit(""))


def _first_meta(metas: Column, key: str, value: str) -> Column:
    hit = F.filter(metas, lambda m: m[key] == value)
    return F.when(F.size(hit) > 0, F.element_at(hit, 1)["content"])


def raw_head(html: Column) -> Column:
    """Struct of the raw (undecoded) head values of a page."""
    metas = F.transform(
        F.regexp_extract_all(html, F.lit(_META), 0),
        lambda t: F.struct(F.lower(F.trim(_attr(t, "name"))).alias("name"),
                           F.lower(F.trim(_attr(t, "property"))).alias("property"),
                           _attr(t, "content").alias("content")))
    title = F.when(html.rlike(_TITLE), F.regexp_extract(html, _TITLE, 1))
    return F.struct(
        title.alias("title"),
        _first_meta(metas, "name", "description").alias("description"),
        _first_meta(metas, "property", "og:description").alias("og_description"),
        _first_meta(metas, "name", "publisher").alias("publisher"),
        _first_meta(metas, "property", "og:site_name").alias("og_site_name"),
        _first_meta(metas, "property", "article:published_time").alias("published"),
    )


def clean_text(s: str | None) -> str | None:
    """Decode entities, collapse white space, trim; blank gives None."""
    if s is None:
        return None
    out = " ".join(_html.unescape(s).split())
    return out or None


@F.pandas_udf(T.StringType())
def clean_value(s: pd.Series) -> pd.Series:
    """Arrow-batched :func:`clean_text` over a column of short values."""
    return s.map(clean_text, na_action="ignore")
