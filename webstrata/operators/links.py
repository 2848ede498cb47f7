"""Links between archived pages and domains, and graph algorithms over them.

Iterative algorithms (PageRank, connected components) run as DataFrame
joins and aggregations until nothing changes any more; each round's state is
checkpointed to the shared folder, which cuts the lineage and keeps it when
an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.urls import is_absolute_link, sha256_hex, url_domain
from webstrata.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Write a round's state to the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def outlink_edges(captures: DataFrame, fragments: DataFrame) -> DataFrame:
    """Absolute links from captured pages, per source URL and target.

    Occurrences are counted per content first (each content once however
    often captured) and then spread over the distinct URLs of the content.
    """
    occ = (fragments.select("content_id", F.explode("href").alias("target"))
           .where(is_absolute_link(F.col("target")))
           .groupBy("content_id", "target").agg(F.count(F.lit(1)).alias("n")))
    sources = captures.select("content_id", F.col("url").alias("source_url")).distinct()
    return (occ.join(sources, "content_id")
            .groupBy("source_url", "target").agg(F.sum("n").cast("long").alias("n_links"))
            .select("source_url", "target", sha256_hex(F.col("target")).alias("target_id"), "n_links"))


def archived_link_targets(edges: DataFrame, captures: DataFrame) -> DataFrame:
    """Link targets and whether the archive captured them (exact URL)."""
    targets = edges.groupBy("target").agg(F.count_distinct("source_url").alias("n_sources"))
    caps = captures.groupBy(F.col("url").alias("target")).agg(F.count(F.lit(1)).alias("n_cap"))
    return (targets.join(caps, "target", "left")
            .select("target", sha256_hex(F.col("target")).alias("target_id"),
                    F.col("n_cap").isNotNull().alias("archived"),
                    F.coalesce("n_cap", F.lit(0)).cast("long").alias("n_captures"),
                    "n_sources"))


def site_link_graph(edges: DataFrame) -> DataFrame:
    """Weighted links between distinct, non-empty domains."""
    d = edges.select(url_domain(F.col("source_url")).alias("source_domain"),
                     url_domain(F.col("target")).alias("target_domain"), "source_url", "n_links")
    return (d.where((F.col("source_domain") != "") & (F.col("target_domain") != "")
                    & (F.col("source_domain") != F.col("target_domain")))
            .groupBy("source_domain", "target_domain")
            .agg(F.sum("n_links").cast("long").alias("n_links"),
                 F.count_distinct("source_url").alias("n_source_urls")))


def pagerank(graph: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank over an unweighted directed domain graph.

    ``graph`` has ``source_domain`` and ``target_domain``; nodes without
    out-links spread their rank evenly.  Iterates until the largest change
    is below ``tol``.  Returns ``domain, rank, out_degree, in_degree``.
    """
    e = graph.select(F.col("source_domain").alias("src"), F.col("target_domain").alias("dst")).distinct()
    e = _cut(e)
    nodes = (e.select(F.col("src").alias("domain")).union(e.select(F.col("dst").alias("domain")))
             .distinct())
    outdeg = e.groupBy(F.col("src").alias("domain")).agg(F.count(F.lit(1)).alias("out_degree"))
    indeg = e.groupBy(F.col("dst").alias("domain")).agg(F.count(F.lit(1)).alias("in_degree"))
    deg = (nodes.join(outdeg, "domain", "left").join(indeg, "domain", "left")
           .select("domain", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                   F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")))
    deg = _cut(deg)
    n = deg.count()
    if n == 0:
        return deg.select("domain", F.lit(0.0).alias("rank"), "out_degree", "in_degree")
    ranks = _cut(deg.select("domain", "out_degree", F.lit(1.0 / n).alias("rank")))
    delta = 1.0
    while delta >= tol:
        dangling = ranks.where(F.col("out_degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (e.join(ranks.select(F.col("domain").alias("src"), "rank", "out_degree"), "src")
                   .groupBy(F.col("dst").alias("domain"))
                   .agg(F.sum(F.col("rank") / F.col("out_degree")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.select("domain", "out_degree", F.col("rank").alias("old"))
               .join(contrib, "domain", "left")
               .select("domain", "out_degree", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = _cut(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("domain", "out_degree", "rank")
    return ranks.join(deg.select("domain", "in_degree"), "domain").select(
        "domain", "rank", "out_degree", "in_degree")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest-label connected components of an undirected graph.

    ``edges`` has columns ``a`` and ``b``.  Each node starts with its own
    label; every round it takes the smallest label among its neighbours and
    then the previous label of the node its label names (pointer jumping),
    until no label changes.  A label is always a node of the same component and
    never grows, so the fixpoint gives every node its component's smallest
    node.  The jump lets labels travel along long chains in a number of
    rounds that grows with the logarithm of the chain length rather than
    with the length itself.  Returns ``node, component``.
    """
    # every round is written: the plan reads the last labels three times
    both = _cut(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    links = both.where(F.col("a") != F.col("b"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label"))
    labels = _cut(labels)
    moved = True
    while moved:
        near = (links.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labels = _cut(labels.join(near, "node", "left").join(parents, "label")
                      .select("node", F.least("near", "parent").alias("label"), F.col("label").alias("before")))
        moved = bool(labels.where(F.col("label") != F.col("before")).head(1))
        labels = labels.select("node", "label")
    return labels.withColumnRenamed("label", "component")


def site_link_components(graph: DataFrame) -> DataFrame:
    """Domains with their component (smallest domain) and its size."""
    cc = connected_components(graph.select(F.col("source_domain").alias("a"),
                                           F.col("target_domain").alias("b")))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return cc.join(sizes, "component").select(F.col("node").alias("domain"), "component", "size")


def url_alias_clusters(captures: DataFrame) -> DataFrame:
    """URLs linked through shared contents, with cluster sizes.

    Nodes are URLs and content ids in one bipartite graph; a content id is
    prefixed so that it sorts after every URL and never becomes a label
    while the component has a URL.
    """
    pairs = captures.select("url", "content_id").distinct()
    edges = pairs.select(F.concat(F.lit("0"), F.col("url")).alias("a"),
                         F.concat(F.lit("1"), F.col("content_id")).alias("b"))
    cc = connected_components(edges)
    urls = (cc.where(F.col("node").startswith("0"))
            .select(F.expr("substring(node, 2)").alias("url"),
                    F.expr("substring(component, 2)").alias("cluster")))
    contents = (cc.where(F.col("node").startswith("1"))
                .select(F.expr("substring(component, 2)").alias("cluster")))
    nu = urls.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_urls"))
    nc = contents.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_contents"))
    return (urls.join(nu, "cluster").join(nc, "cluster", "left")
            .select("url", "cluster", "n_urls",
                    F.coalesce("n_contents", F.lit(0)).cast("long").alias("n_contents")))
