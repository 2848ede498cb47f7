"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw archive tables registered
as views under their own names (``capture_records``, ``payload_records``,
``site_list``, ``watch_urls``).  Tests run them with DuckDB and compare
with the Spark jobs; timestamps are UTC.
"""

# Typed, usable captures, one per record id (shared by the queries below).
CAPTURES_CTE = r"""
WITH meta AS (
  SELECT DISTINCT ON (record_id) record_id,
         metadata['content'] AS content_id, metadata['url'] AS url, metadata['date'] AS date,
         metadata['crawl_session'] AS crawl_session, metadata['active'] AS active,
         metadata['corpus'] AS corpus, metadata['type'] AS mime_type,
         metadata['client_country'] AS client_country, metadata['client_lang'] AS client_lang,
         metadata['level'] AS level
  FROM capture_records WHERE kind = 'metadata'
),
typed AS (
  SELECT *,
    CASE WHEN crawl_session IS NULL THEN NULL
         WHEN position('@' IN crawl_session) > 0 THEN substr(crawl_session, 1, position('@' IN crawl_session) - 1)
         ELSE crawl_session END AS site,
    CASE WHEN regexp_full_match(split_part(date, 'T', 1), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(split_part(date, 'T', 1), '%Y-%m-%d') AS DATE) END AS day,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
         THEN try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S')
              - CASE WHEN substr(date, 20) = 'Z' THEN INTERVAL 0 MINUTE
                     ELSE (CASE WHEN substr(date, 20, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(date, 21, 2) AS INTEGER) * 60 + CAST(substr(date, 24, 2) AS INTEGER))
                          * INTERVAL 1 MINUTE END END AS download_ts,
    CASE WHEN regexp_full_match(regexp_extract(crawl_session, '^[^@]*@(.*)$', 1), '\d{8}T\d{6}Z')
         THEN try_strptime(substr(regexp_extract(crawl_session, '^[^@]*@(.*)$', 1), 1, 15), '%Y%m%dT%H%M%S') END AS crawl_ts
  FROM meta
),
classified AS (
  SELECT *, CASE WHEN content_id IS NULL OR content_id = '' THEN 'no_content'
                 WHEN url IS NULL OR url = '' THEN 'no_url'
                 WHEN day IS NULL THEN 'bad_date' END AS reason
  FROM typed
),
captures AS (SELECT * FROM classified WHERE reason IS NULL)
"""

SITES_CTE = r"""
, sites AS (
  SELECT DISTINCT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS site FROM site_list
  WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(entry, '^\s+|\s+$', '', 'g'), '#')
)
"""

SCAN_CAPTURES_SQL = CAPTURES_CTE + """
SELECT record_id, content_id, url, date, crawl_session, site, day, download_ts, crawl_ts,
       active, corpus, mime_type, client_country, client_lang, level
FROM captures
"""

CAPTURE_REJECTS_SQL = CAPTURES_CTE + """
SELECT record_id, reason, url, date FROM classified WHERE reason IS NOT NULL
"""

SCAN_PAYLOADS_SQL = """
SELECT DISTINCT ON (record_id) record_id AS content_id, body, octet_length(body) AS n_bytes
FROM payload_records WHERE kind = 'data'
"""

LOAD_SITE_LIST_SQL = "WITH" + SITES_CTE.lstrip().lstrip(",") + " SELECT site FROM sites"

SELECT_CAPTURES_SQL = CAPTURES_CTE + SITES_CTE + """
SELECT record_id, content_id, url, site, day FROM captures
WHERE ((SELECT count(*) FROM sites) = 0 OR site IN (SELECT site FROM sites))
  AND position('/forum/archive/' IN url) = 0
  AND day >= DATE '2010-01-01' AND day < DATE '2011-01-01'
"""

ASSIGN_WINDOWS_SQL = CAPTURES_CTE + """
SELECT record_id, day,
  CASE WHEN day < DATE '2010-01-01' THEN DATE '2009-06-01'
       WHEN day < DATE '2010-02-01' THEN DATE '2010-01-01' ELSE DATE '2010-02-01' END AS window_start,
  CASE WHEN day < DATE '2010-01-01' THEN DATE '2010-01-01'
       WHEN day < DATE '2010-02-01' THEN DATE '2010-02-01' ELSE DATE '2011-06-01' END AS window_end
FROM captures WHERE day >= DATE '2009-06-01' AND day < DATE '2011-06-01'
"""

FORUM_THREADS_SQL = CAPTURES_CTE + """
SELECT url, (contains(url, '/forum') AND NOT (
  contains(url, '/forum/profil') OR contains(url, '/forum/list') OR contains(url, '/forum/login.php')
  OR contains(url, '/forum/admin') OR contains(url, '/forum/posting') OR contains(url, '/forum/mods')
  OR contains(url, '/forum/pm') OR contains(url, 'folder_id=') OR contains(url, 'forum/register')
  OR contains(url, 'forum/addon') OR contains(url, 'forum/control') OR contains(url, 'forum/read')
  OR contains(url, 'forum/login') OR contains(url, 'forum/edit') OR contains(url, 'forum/follow')
  OR contains(url, '-quote') OR contains(url, '.html?') OR contains(url, '.php'))) AS is_forum
FROM (SELECT DISTINCT url FROM captures)
"""

URL_ATTRIBUTES_SQL = CAPTURES_CTE + r"""
SELECT url, sha256(url) AS url_id,
  regexp_replace(lower(regexp_replace(regexp_replace(
      regexp_extract(url, '^(?:.*?://)?([^/?#]*)', 1), '^.*@', ''), ':.*$', '')), '^www\.', '') AS domain,
  CASE WHEN lower(regexp_extract(url, '^(?:.*?://)?[^/?#]*/([^/?#]*)', 1)) = '' THEN 'home'
       ELSE lower(regexp_extract(url, '^(?:.*?://)?[^/?#]*/([^/?#]*)', 1)) END AS space
FROM (SELECT DISTINCT url FROM captures)
"""

URL_CHANGE_DAYS_SQL = CAPTURES_CTE + """
SELECT url, content_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_captures
FROM captures GROUP BY url, content_id
"""

CHANGE_TIMELINE_SQL = CAPTURES_CTE + """
SELECT c.url, c.content_id, min(c.day) AS first_day
FROM captures c JOIN watch_urls w ON c.url = w.url AND c.site = w.site
GROUP BY c.url, c.content_id
"""

CRAWL_SESSION_SUMMARY_SQL = CAPTURES_CTE + """
SELECT crawl_session, any_value(site) AS site, any_value(crawl_ts) AS crawl_ts, count(*) AS n_captures,
       count(DISTINCT url) AS n_urls, count(DISTINCT content_id) AS n_contents,
       min(download_ts) AS first_download, max(download_ts) AS last_download
FROM captures WHERE crawl_session IS NOT NULL GROUP BY crawl_session
"""

SITE_CAPTURE_SUMMARY_SQL = CAPTURES_CTE + """
SELECT site, count(*) AS n_captures, count(*) FILTER (WHERE active = '1') AS n_active,
       count(DISTINCT url) AS n_urls, count(DISTINCT content_id) AS n_contents,
       min(day) AS first_day, max(day) AS last_day
FROM captures GROUP BY site
"""

DAILY_CAPTURES_SQL = CAPTURES_CTE + """
, first_days AS (SELECT content_id, min(day) AS first FROM captures GROUP BY content_id)
SELECT c.site, c.day, count(*) AS n_captures, count(DISTINCT c.url) AS n_urls,
       count(DISTINCT CASE WHEN f.first = c.day THEN c.content_id END) AS n_new_contents
FROM captures c JOIN first_days f USING (content_id) GROUP BY c.site, c.day
"""

MISSING_PAYLOADS_SQL = CAPTURES_CTE + """
SELECT content_id, count(*) AS n_captures, count(DISTINCT url) AS n_urls, min(day) AS first_day
FROM captures
WHERE content_id NOT IN (SELECT record_id FROM payload_records WHERE kind = 'data')
GROUP BY content_id
"""

ORPHAN_PAYLOADS_SQL = CAPTURES_CTE + """
SELECT DISTINCT ON (record_id) record_id AS content_id, octet_length(body) AS n_bytes
FROM payload_records
WHERE kind = 'data' AND record_id NOT IN (SELECT content_id FROM captures)
"""

CLIENT_MIX_SQL = CAPTURES_CTE + """
SELECT corpus, client_country, client_lang, count(*) AS n_captures, count(DISTINCT site) AS n_sites,
       count(DISTINCT content_id) AS n_contents
FROM captures GROUP BY corpus, client_country, client_lang
"""

VERSION_LIFETIMES_SQL = CAPTURES_CTE + """
, spans AS (
  SELECT url, content_id, min(download_ts) AS first_seen, max(download_ts) AS last_seen
  FROM captures WHERE download_ts IS NOT NULL GROUP BY url, content_id
)
SELECT url, content_id,
       CAST(row_number() OVER (PARTITION BY url ORDER BY first_seen, content_id) AS INTEGER) AS seq,
       first_seen, last_seen,
       lead(first_seen) OVER (PARTITION BY url ORDER BY first_seen, content_id) AS next_first_seen
FROM spans
"""

CAPTURE_INTERVALS_SQL = CAPTURES_CTE + """
, timed AS (
  SELECT url, epoch(download_ts) - lag(epoch(download_ts)) OVER (PARTITION BY url ORDER BY download_ts, record_id) AS gap,
         epoch(download_ts) AS t
  FROM captures WHERE download_ts IS NOT NULL
)
SELECT url, count(*) AS n_captures, CAST(min(gap) AS BIGINT) AS min_gap_s, CAST(max(gap) AS BIGINT) AS max_gap_s,
       (max(t) - min(t)) / (count(*) - 1) AS mean_gap_s
FROM timed GROUP BY url HAVING count(*) >= 2
"""

URL_VERSION_COUNTS_SQL = CAPTURES_CTE + """
, ordered AS (
  SELECT url, content_id,
         lag(content_id) OVER (PARTITION BY url ORDER BY download_ts, record_id) AS prev
  FROM captures WHERE download_ts IS NOT NULL
),
changes AS (SELECT url, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> content_id) AS n_changes
            FROM ordered GROUP BY url)
SELECT c.url, count(*) AS n_captures, count(DISTINCT c.content_id) AS n_contents,
       coalesce(any_value(ch.n_changes), 0) AS n_changes, min(c.day) AS first_day, max(c.day) AS last_day
FROM captures c LEFT JOIN changes ch USING (url) GROUP BY c.url
"""

CONTENT_REVERTS_SQL = CAPTURES_CTE + """
, ordered AS (
  SELECT url, content_id, record_id, download_ts,
         lag(content_id) OVER (PARTITION BY url ORDER BY download_ts, record_id) AS prev
  FROM captures WHERE download_ts IS NOT NULL
),
marked AS (
  SELECT o.*, (prev IS NOT NULL AND prev <> content_id AND EXISTS (
      SELECT 1 FROM ordered e WHERE e.url = o.url AND e.content_id = o.content_id
        AND (e.download_ts, e.record_id) < (o.download_ts, o.record_id))) AS is_revert
  FROM ordered o
)
SELECT url, count(*) FILTER (WHERE is_revert) AS n_reverts, count(*) AS n_captures,
       count(DISTINCT content_id) AS n_contents
FROM marked GROUP BY url HAVING count(*) FILTER (WHERE is_revert) > 0
"""

SESSION_NEW_URLS_SQL = CAPTURES_CTE + """
, c AS (SELECT * FROM captures WHERE crawl_session IS NOT NULL AND download_ts IS NOT NULL),
firsts AS (SELECT url, arg_min(crawl_session, (download_ts, record_id)) AS crawl_session FROM c GROUP BY url)
SELECT s.crawl_session, count(DISTINCT s.url) AS n_urls,
       coalesce(any_value(n.n_new), 0) AS n_new_urls
FROM c s LEFT JOIN (SELECT crawl_session, count(*) AS n_new FROM firsts GROUP BY crawl_session) n
  USING (crawl_session)
GROUP BY s.crawl_session
"""

SHARED_CONTENT_URLS_SQL = CAPTURES_CTE + """
SELECT content_id, count(DISTINCT url) AS n_urls, count(DISTINCT site) AS n_sites, count(*) AS n_captures,
       list_sort(list(DISTINCT url)) AS urls
FROM captures GROUP BY content_id HAVING count(DISTINCT url) >= 2
"""

TOP_SHARED_CONTENTS_SQL = CAPTURES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_urls DESC, n_captures DESC, content_id) AS INTEGER) AS rank,
       content_id, n_urls, n_captures
FROM (SELECT content_id, count(DISTINCT url) AS n_urls, count(*) AS n_captures FROM captures GROUP BY content_id)
QUALIFY rank <= 20
"""

OFFSITE_CAPTURES_SQL = CAPTURES_CTE + r"""
, d AS (
  SELECT record_id, site, url,
    regexp_replace(lower(regexp_replace(regexp_replace(
      regexp_extract(url, '^(?:.*?://)?([^/?#]*)', 1), '^.*@', ''), ':.*$', '')), '^www\.', '') AS domain
  FROM captures WHERE site IS NOT NULL
)
SELECT record_id, site, url, domain FROM d
WHERE NOT ends_with('.' || domain, '.' || regexp_replace(lower(site), '^www\.', ''))
"""

MIME_PROFILE_SQL = CAPTURES_CTE + """
, sizes AS (SELECT DISTINCT ON (record_id) record_id AS content_id, octet_length(body) AS n_bytes
            FROM payload_records WHERE kind = 'data'),
per AS (SELECT mime_type, content_id, count(*) AS n FROM captures GROUP BY mime_type, content_id)
SELECT p.mime_type, sum(p.n) AS n_captures, count(*) AS n_contents, count(s.n_bytes) AS n_stored,
       coalesce(sum(s.n_bytes), 0) AS stored_bytes
FROM per p LEFT JOIN sizes s USING (content_id) GROUP BY p.mime_type
"""

WINDOWED_CTE = CAPTURES_CTE + SITES_CTE + """
, sel AS (
  SELECT *, CASE WHEN day < DATE '2010-06-01' THEN DATE '2009-06-01' ELSE DATE '2010-06-01' END AS window_start
  FROM captures
  WHERE ((SELECT count(*) FROM sites) = 0 OR site IN (SELECT site FROM sites))
    AND position('/forum/archive/' IN url) = 0
    AND day >= DATE '2009-06-01' AND day < DATE '2011-06-01'
)
"""

VERSION_CAPTURES_SQL = WINDOWED_CTE + """
SELECT window_start,
       CASE WHEN window_start = DATE '2009-06-01' THEN DATE '2010-06-01' ELSE DATE '2011-06-01' END AS window_end,
       content_id,
       row_number() OVER (PARTITION BY window_start, content_id
                          ORDER BY download_ts NULLS FIRST, crawl_session NULLS FIRST, url NULLS FIRST, record_id) AS position,
       record_id, url, crawl_session, crawl_ts, download_ts
FROM sel
"""

VERSION_HISTORY_SQL = WINDOWED_CTE + """
SELECT window_start,
       CASE WHEN window_start = DATE '2009-06-01' THEN DATE '2010-06-01' ELSE DATE '2011-06-01' END AS window_end,
       content_id, count(*) AS n_captures,
       list(crawl_session ORDER BY download_ts NULLS FIRST, crawl_session NULLS FIRST, url NULLS FIRST, record_id) AS crawl_id,
       list(crawl_ts ORDER BY download_ts NULLS FIRST, crawl_session NULLS FIRST, url NULLS FIRST, record_id) AS crawl_date,
       min(crawl_ts) AS crawl_date_first, max(crawl_ts) AS crawl_date_last,
       list(download_ts ORDER BY download_ts NULLS FIRST, crawl_session NULLS FIRST, url NULLS FIRST, record_id) AS page_downl_date,
       min(download_ts) AS page_downl_date_first, max(download_ts) AS page_downl_date_last,
       arg_max(url, (download_ts, crawl_session, url, record_id)) AS url,
       coalesce(arg_max(active, (download_ts, crawl_session, url, record_id)) = '1', false) AS active,
       arg_max(corpus, (download_ts, crawl_session, url, record_id)) AS corpus,
       arg_max(mime_type, (download_ts, crawl_session, url, record_id)) AS mime_type,
       arg_max(client_country, (download_ts, crawl_session, url, record_id)) AS client_country,
       arg_max(client_lang, (download_ts, crawl_session, url, record_id)) AS client_lang
FROM sel GROUP BY window_start, content_id
"""

WINDOW_VERSION_REPORT_SQL = CAPTURES_CTE + SITES_CTE + """
, sel AS (
  SELECT *, CASE WHEN day < DATE '2010-06-01' THEN DATE '2009-06-01' ELSE DATE '2010-06-01' END AS window_start
  FROM captures
  WHERE ((SELECT count(*) FROM sites) = 0 OR site IN (SELECT site FROM sites))
    AND position('/forum/archive/' IN url) = 0
    AND day >= DATE '2009-06-01' AND day < DATE '2011-06-01'
),
v AS (SELECT window_start, content_id, count(*) AS n FROM sel GROUP BY window_start, content_id),
f AS (SELECT content_id, min(window_start) AS first_ws FROM v GROUP BY content_id)
SELECT window_start, count(*) AS n_versions, count(*) FILTER (WHERE window_start = first_ws) AS n_new,
       count(*) FILTER (WHERE window_start > first_ws) AS n_carried, sum(n) AS n_captures
FROM v JOIN f USING (content_id) GROUP BY window_start
"""

BY_QUERY = {
    "scan_captures": SCAN_CAPTURES_SQL,
    "capture_rejects": CAPTURE_REJECTS_SQL,
    "scan_payloads": SCAN_PAYLOADS_SQL,
    "load_site_list": LOAD_SITE_LIST_SQL,
    "select_captures": SELECT_CAPTURES_SQL,
    "assign_windows": ASSIGN_WINDOWS_SQL,
    "forum_threads": FORUM_THREADS_SQL,
    "url_attributes": URL_ATTRIBUTES_SQL,
    "url_change_days": URL_CHANGE_DAYS_SQL,
    "change_timeline": CHANGE_TIMELINE_SQL,
    "crawl_session_summary": CRAWL_SESSION_SUMMARY_SQL,
    "site_capture_summary": SITE_CAPTURE_SUMMARY_SQL,
    "daily_captures": DAILY_CAPTURES_SQL,
    "missing_payloads": MISSING_PAYLOADS_SQL,
    "orphan_payloads": ORPHAN_PAYLOADS_SQL,
    "client_mix": CLIENT_MIX_SQL,
    "version_lifetimes": VERSION_LIFETIMES_SQL,
    "capture_intervals": CAPTURE_INTERVALS_SQL,
    "url_version_counts": URL_VERSION_COUNTS_SQL,
    "content_reverts": CONTENT_REVERTS_SQL,
    "session_new_urls": SESSION_NEW_URLS_SQL,
    "shared_content_urls": SHARED_CONTENT_URLS_SQL,
    "top_shared_contents": TOP_SHARED_CONTENTS_SQL,
    "offsite_captures": OFFSITE_CAPTURES_SQL,
    "mime_profile": MIME_PROFILE_SQL,
    "version_history": VERSION_HISTORY_SQL,
    "version_captures": VERSION_CAPTURES_SQL,
    "window_version_report": WINDOW_VERSION_REPORT_SQL,
}
