"""URL expressions: ids, hosts, domains and site spaces.

Regular expressions are used instead of ``parse_url`` because archived URLs
carry spaces, non-ASCII text and stray characters that make URL parsers
return null or fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The host is the text after the first "://" (or from the start) up to the
# first '/', '?', '#' or the end.  The scheme is matched once and for all, so
# a URL within the query is never taken for the page's own.
_HOST = r"^(?s)(?>(?:.*?://)?)([^/?#]*)"
_SPACE = r"^(?s)(?>(?:.*?://)?)[^/?#]*/([^/?#]*)"


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null stays null."""
    return F.sha2(c, 256)


def url_host(url: Column) -> Column:
    return F.regexp_extract(url, _HOST, 1)


def url_rest(url: Column) -> Column:
    """What follows the host, as written."""
    return F.regexp_replace(url, r"^(?s)(?>(?:.*?://)?)[^/?#]*", "")


def host_domain(host: Column) -> Column:
    """Host without user info, port, case or one leading ``www.``."""
    no_user = F.regexp_replace(host, r"^.*@", "")
    no_port = F.regexp_replace(no_user, r":.*$", "")
    return F.regexp_replace(F.lower(no_port), r"^www\.", "")


def url_domain(url: Column) -> Column:
    return host_domain(url_host(url))


def replay_key(url: Column) -> Column:
    """URL in the sort order of replay tools: the domain from its end, then the path."""
    domain = F.array_join(F.reverse(F.split(url_domain(url), r"\.")), ",")
    rest = F.lower(F.regexp_replace(url, r"(?s)^(?>(?:.*?://)?)[^/?#]*|#.*$", ""))
    return F.concat(domain, F.when(rest.startswith("/"), F.lit(")")).otherwise(F.lit(")/")), rest)


def url_space(url: Column) -> Column:
    """Lower-cased first path segment, ``home`` when it is empty."""
    seg = F.lower(F.regexp_extract(url, _SPACE, 1))
    return F.when(seg == "", F.lit("home")).otherwise(seg)


def site_key(site: Column) -> Column:
    """A session site put in the same form as a URL domain."""
    return F.regexp_replace(F.lower(site), r"^www\.", "")


def is_absolute_link(href: Column) -> Column:
    return F.lower(href).startswith("http://") | F.lower(href).startswith("https://")


# Substrings that mark a forum URL as something other than a thread page
# (profiles, lists, logins, admin and posting forms, quotes, scripts).
FORUM_EXCLUSIONS = [
    "/forum/profil", "/forum/list", "/forum/login.php", "/forum/admin",
    "/forum/posting", "/forum/mods", "/forum/pm", "folder_id=",
    "forum/register", "forum/addon", "forum/control", "forum/read",
    "forum/login", "forum/edit", "forum/follow", "-quote", ".html?", ".php",
]


def is_forum_thread(url: Column) -> Column:
    """True for a URL containing ``/forum`` and none of the exclusions."""
    cond = url.contains("/forum")
    for s in FORUM_EXCLUSIONS:
        cond = cond & ~url.contains(s)
    return cond
