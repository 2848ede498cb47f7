"""Analytic jobs over the archive: URL timelines, profiles, link graphs,
fragment circulation, sketches and near-duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.dates import utc_day
from webstrata.functions.urls import is_forum_thread, sha256_hex, url_domain
from webstrata.operators import extract, links, profiles, similarity, sketches, timelines
from webstrata.operators.documents import selected_contents
from webstrata.plans.catalog import selected_windowed, url_attributes_of
from webstrata.plans.documents import FragmentRun
from webstrata.plans.inputs import DEFAULT_BOUNDARIES, Archive
from webstrata.session import stored

# ------------------------------------------------------------ URL history


def url_change_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each content seen under each URL with first and last day."""
    return timelines.url_change_days(Archive(spark, folder).captures())


def version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetimes of each URL's contents and their successors."""
    return timelines.version_lifetimes(Archive(spark, folder).captures())


def content_reverts(spark: SparkSession, folder: str) -> DataFrame:
    """URLs whose content returned to an earlier version."""
    return timelines.content_reverts(Archive(spark, folder).captures())


def url_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Churn of each URL: contents and content changes."""
    return timelines.url_version_counts(Archive(spark, folder).captures())


def capture_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Recapture gaps of each URL."""
    return timelines.capture_intervals(Archive(spark, folder).captures())


def url_state_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Content of each watched URL at each session start of its site."""
    a = Archive(spark, folder)
    return timelines.url_state_asof(a.captures(), a.watch())


def session_new_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URLs discovered by each crawl session."""
    return timelines.session_new_urls(Archive(spark, folder).captures())


# --------------------------------------------------------------- profiles


def crawl_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl session: site, start, captures, URLs, contents, span."""
    return profiles.crawl_session_summary(Archive(spark, folder).captures())


def offsite_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of another domain made during a site's session."""
    return profiles.offsite_captures(Archive(spark, folder).captures())


def shared_content_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Contents served under more than one URL."""
    return profiles.shared_content_urls(Archive(spark, folder).captures())


def top_shared_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty contents seen under the most URLs."""
    return profiles.top_shared_contents(Archive(spark, folder).captures())


def site_capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl site: captures, active share, URLs, contents, days."""
    return profiles.site_capture_summary(Archive(spark, folder).captures())


def daily_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures per site and day with newly seen contents."""
    return profiles.daily_captures(Archive(spark, folder).captures())


def missing_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Contents referred to but not stored."""
    a = Archive(spark, folder)
    return profiles.missing_payloads(a.captures(), profiles.payload_ids(a.payload_records()))


def orphan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads no usable capture refers to."""
    a = Archive(spark, folder)
    return profiles.orphan_payloads(a.payload_sizes(), a.captures())


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids stored more than once in either archive file."""
    a = Archive(spark, folder)
    return profiles.duplicate_records(a.capture_records(), a.payload_records())


def mime_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Captures, contents and stored bytes per declared MIME type."""
    a = Archive(spark, folder)
    return profiles.mime_profile(a.captures(), a.payload_sizes())


def client_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Captures by corpus, crawler country and language."""
    return profiles.client_mix(Archive(spark, folder).captures())


def _headers_of_captured(a: Archive) -> DataFrame:
    """Page heads of the payloads that some usable capture refers to."""
    return extract.page_headers(extract.decode_payloads(
        a.selected_payloads(selected_contents(a.captures()))))


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between declared publication and first download."""
    a = Archive(spark, folder)
    return profiles.publication_lag(a.captures(), _headers_of_captured(a))


def title_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Titles each URL carried over time."""
    a = Archive(spark, folder)
    return profiles.title_changes(a.captures(), _headers_of_captured(a))


# ----------------------------------------------------- documents and events


def date_level_profile(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Fragment documents per window, domain and date level."""
    d = FragmentRun(spark, folder, boundaries).fragment_documents()
    return d.groupBy("window_start", "page_domain", "frag_date_level").agg(
        F.count(F.lit(1)).alias("n_documents"), F.count_distinct("page_downl_id").alias("n_pages"))


def title_event_groups(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Page events grouped by shared title id."""
    e = FragmentRun(spark, folder, boundaries).page_events()
    return e.groupBy("id").agg(
        F.first("title").alias("title"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("url").alias("n_urls"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def event_daily_counts(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Page events per URL domain and UTC day."""
    e = FragmentRun(spark, folder, boundaries).page_events()
    return (e.select(url_domain(F.col("url")).alias("domain"), utc_day(F.col("date")).alias("day"),
                     "id", "content_id")
            .groupBy("domain", "day")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("id").alias("n_titles"),
                 F.count_distinct("content_id").alias("n_pages")))


# ------------------------------------------------------------- fragments


def _fragments(a: Archive) -> DataFrame:
    return extract.decode_fragment_json(a.responses())


def forum_thread_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Posts in each version of each forum thread page."""
    a = Archive(spark, folder)
    caps = a.captures().where(F.coalesce(is_forum_thread(F.col("url")), F.lit(False)))
    per = caps.groupBy("url", "content_id").agg(F.min("download_ts").alias("first_seen"))
    usable = extract.usable_pages(extract.parse_responses(a.responses()))
    posts = usable.select("content_id", F.size(F.filter(
        "frags", lambda f: F.coalesce(F.size(f["author"]), F.lit(0)) > 0)).cast("long").alias("n_posts"))
    return per.join(posts, "content_id").select("url", "content_id", "n_posts", "first_seen")


def _forum_posts(a: Archive) -> tuple[DataFrame, DataFrame]:
    """Posts (dated, authored, with text) and forum-thread (content, domain) pairs."""
    caps = a.captures().where(F.coalesce(is_forum_thread(F.col("url")), F.lit(False)))
    where = caps.select("content_id", url_domain(F.col("url")).alias("domain")).distinct()
    f = _fragments(a)
    posts = (f.where((F.size("author") > 0) & (F.size("date") > 0) & F.col("text").isNotNull())
             .join(where.select("content_id").distinct(), "content_id", "left_semi")
             .select("content_id", sha256_hex(F.col("text")).alias("post_id"),
                     F.col("date")[0].alias("post_time"), "author"))
    return posts, where


def forum_post_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct forum posts and authors per domain and posting day.

    Every post has at least one author, so exploding the authors keeps
    every post and both distinct counts come from one aggregation.
    """
    posts, where = _forum_posts(Archive(spark, folder))
    p = (posts.join(where, "content_id")
         .select("domain", utc_day(F.col("post_time")).alias("day"), "post_id",
                 F.explode("author").alias("a")))
    return p.groupBy("domain", "day").agg(
        F.count_distinct("post_id").alias("n_posts"), F.count_distinct("a").cast("long").alias("n_authors"))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, pages and posting span per forum domain and author."""
    posts, where = _forum_posts(Archive(spark, folder))
    p = posts.join(where, "content_id").select("domain", "content_id", "post_id", "post_time",
                                               F.explode("author").alias("author"))
    return p.groupBy("domain", "author").agg(
        F.count_distinct("post_id").alias("n_posts"), F.count_distinct("content_id").alias("n_pages"),
        F.min("post_time").alias("first_post"), F.max("post_time").alias("last_post"))


def _text_ids(a: Archive) -> DataFrame:
    return (_fragments(a).where(F.col("text").isNotNull())
            .select("content_id", sha256_hex(F.col("text")).alias("text_id")).distinct())


def _per_text(texts: DataFrame, per_content: DataFrame, *totals: Column) -> DataFrame:
    """Totals over the rows of all contents that carry a text, for each text.

    Most texts of a page occur on that page alone, so they share their totals:
    texts carried by the same contents, told by two hashes of their set, are
    counted once.  A shared error page thus meets its many URLs once, not once
    for each of its texts.
    """
    texts = stored(texts, "text-ids")
    carried = texts.groupBy("text_id").agg(F.struct(*[F.bit_xor(F.xxhash64(F.lit(i), "content_id")).alias(f"h{i}") for i in range(2)]).alias("carriers"))
    one_each = carried.groupBy("carriers").agg(F.min("text_id").alias("text_id"))
    found = texts.join(one_each, "text_id").join(per_content, "content_id").groupBy("carriers").agg(*totals)
    return carried.join(found, "carriers").drop("carriers")


def cross_site_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Identical fragment texts found on pages of several domains."""
    a = Archive(spark, folder)
    per = (a.captures().select("content_id", url_domain(F.col("url")).alias("domain"), "download_ts")
           .groupBy("content_id", "domain").agg(F.min("download_ts").alias("t")))
    return (_per_text(_text_ids(a), per, F.array_sort(F.collect_set(F.when(F.col("domain") != "", F.col("domain")))).alias("domains"),
                      F.min("t").alias("first_seen"))
            .withColumn("n_domains", F.size("domains").cast("long"))
            .where(F.col("n_domains") >= 2)
            .select("text_id", "n_domains", "domains", "first_seen"))


def fragment_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """First and last appearance of each distinct fragment text."""
    a = Archive(spark, folder)
    per = (a.captures().where(F.col("download_ts").isNotNull())
           .groupBy("content_id", "url")
           .agg(F.min("download_ts").alias("lo"), F.max("download_ts").alias("hi")))
    return _per_text(_text_ids(a), per, F.count_distinct("content_id").alias("n_contents"), F.count_distinct("url").alias("n_urls"),
                     F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))


# ----------------------------------------------------------------- links


def _edges(a: Archive) -> DataFrame:
    return links.outlink_edges(a.captures(), _fragments(a))


def outlink_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute links per source URL and target."""
    return _edges(Archive(spark, folder))


def archived_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets and whether they were captured."""
    a = Archive(spark, folder)
    return links.archived_link_targets(_edges(a), a.captures())


def site_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted domain-to-domain links."""
    return links.site_link_graph(_edges(Archive(spark, folder)))


def site_link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of domains over the domain link graph."""
    return links.pagerank(links.site_link_graph(_edges(Archive(spark, folder))))


def site_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected domain link graph."""
    return links.site_link_components(links.site_link_graph(_edges(Archive(spark, folder))))


def url_alias_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """URLs connected through shared contents."""
    return links.url_alias_clusters(Archive(spark, folder).captures())


# -------------------------------------------------------- sketches, samples


def approx_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct URLs per site."""
    return sketches.approx_distinct_urls(Archive(spark, folder).captures())


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail payload sizes."""
    return sketches.payload_size_quantiles(Archive(spark, folder).payload_sizes())


def heavy_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Content ids holding a large share of all captures."""
    return sketches.heavy_contents(Archive(spark, folder).captures())


def bloom_prune_payloads(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Payload ids whose hash is that of a selected version's id."""
    from webstrata.operators import versions as V
    a = Archive(spark, folder)
    vs = V.version_summary(selected_windowed(a, boundaries))
    return sketches.prune_by_hash(profiles.payload_ids(a.payload_records()), vs)


def site_capture_sample(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Up to 50 uniformly sampled captures per site."""
    return sketches.site_capture_sample(Archive(spark, folder).captures(), seed=seed)


# -------------------------------------------------------- near duplicates


def near_duplicate_fragments(spark: SparkSession, folder: str, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of fragment texts with 3-token-shingle Jaccard >= 0.8."""
    a = Archive(spark, folder)
    texts = (_fragments(a).where(F.col("text").isNotNull()).select("text").distinct()
             .select(sha256_hex(F.col("text")).alias("id"),
                     similarity.token_shingles(F.col("text"), 3, lower=True).alias("shingles")))
    return (similarity.similar_pairs(texts, min_similarity)
            .select(F.col("a").alias("text_a"), F.col("b").alias("text_b"), "similarity"))


def near_duplicate_versions(spark: SparkSession, folder: str, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of contents of one URL whose page texts are near duplicates.

    URLs that always served one content have no pairs; their pages are not read.
    """
    a = Archive(spark, folder)
    served = a.captures().select("content_id", "url")
    changing = served.groupBy("url").agg(F.min("content_id").alias("a"), F.max("content_id").alias("b")).where("a != b")
    served = stored(served.distinct().join(changing, "url", "left_semi"), "changing-urls")
    pairs = served.select(F.col("content_id").alias("id"), F.col("url").alias("g"))
    pages = extract.decode_payloads(a.selected_payloads(selected_contents(served)))
    items = pages.select(F.col("content_id").alias("id"),
                         similarity.token_shingles(similarity.strip_tags(F.col("html")), 5,
                                                   lower=False).alias("shingles"))
    return (similarity.similar_pairs(items, min_similarity, group=pairs)
            .select(F.col("a").alias("content_a"), F.col("b").alias("content_b"), "similarity"))
