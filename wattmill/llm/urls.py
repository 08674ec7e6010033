"""Rule-based URL filtering that propagates blocks to the aliases of blocked URLs.

URLs connected by redirects or canonical links are aliases of each other. A block propagates to every URL in the same
connected component, except those explicitly allowed by a rule. Implemented entirely with DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.llm.blocks import never_broadcast, settled
from wattmill.llm.components import connected_components
from wattmill.workspace import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_LINK_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_PATTERN = r"""(?is)^link.*\srel\s*=\s*(?:["'][^"']*?)?\bcanonical\b"""
_REFRESH_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^"'\s]*)"""
)


def build_url_rules(
    spark: SparkSession, allow: tuple[str, ...] = (), block: tuple[str, ...] = ()
) -> DataFrame:
    """A table of rules for ``judge_urls``, from rules written as a host and a path, like ``example.com/en/``."""
    rules = F.arrays_zip(
        F.lit([*allow, *block]), F.lit(["allow"] * len(allow) + ["block"] * len(block))
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(rules.cast("array<struct<rule: string, action: string>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_by`` and ``verdict`` to pages with ``url`` and ``html`` columns.

    ``rules`` has the columns ``rule`` and ``action`` (``allow`` or ``block``). A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match is returned as ``rule`` and determines the
    verdict; ties resolve to allow.

    A page with no matching rule is blocked if any of its aliases is blocked, and allowed otherwise. ``blocked_by``
    holds the rule that caused the block. Aliases come from canonical links and meta refresh tags in the pages, and from
    ``redirects`` (``url``, ``target``), and need not appear in ``pages``. Alias matching ignores scheme and fragment.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null HTML yields no links,
    and rules or redirects containing a null are ignored.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    decisions = never_broadcast(
        _resolve_url_decisions(pages.select("url"), links, rules)
    )
    base_pages = pages.drop("rule", "blocked_by")
    # Nest the page columns in a struct to avoid column name collisions in the join.
    nested = base_pages.select(F.col("url").cast("string"), F.struct("*").alias("page"))
    joined = join_lookup(nested, decisions, ["url"], "left", small=False).select(
        "page.*", "rule", "blocked_by"
    )
    verdict = F.when(F.col("blocked_by").isNull(), "allow").otherwise("block")
    return joined.withColumns(
        {
            "host": extract_host(F.col("url")),
            "path": extract_path(F.col("url")),
            "verdict": verdict,
        }
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to the next ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and unresolved ``target`` of every canonical link and meta refresh tag."""
    tags = F.array_remove(
        F.regexp_extract_all("html", F.lit(_LINK_TAGS_PATTERN), 1), ""
    )
    tag = F.col("tag")
    target = F.when(
        tag.rlike(_CANONICAL_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
    )
    target = target.when(
        tag.rlike(_REFRESH_PATTERN), F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
    )
    links = pages.select("url", F.explode(tags).alias("tag"))
    return links.select(
        "url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target")
    ).filter("target != ''")


def resolve(base: Column, target: Column) -> Column:
    """Resolve ``target`` against the ``base`` URL. Return null for schemes without a host, such as ``mailto:``."""
    scheme = F.substring_index(base, "://", 1)
    path = extract_path(base)
    origin = F.concat(scheme, F.lit("://"), _extract_url_part(base, 1))
    target_path, suffix = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(
        target, r"(?s)[?#].*", 0
    )
    base_dir = F.when(target.startswith("/"), "").otherwise(
        F.concat(F.regexp_replace(path, r"/[^/]*$", ""), F.lit("/"))
    )
    return (
        F.when(
            target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(target.rlike(r"^[^:]*://"), target),
        )
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("?"), F.concat(origin, path, target))
        .when(target_path == "", base)
        .otherwise(
            F.concat(
                origin, _remove_dot_segments(F.concat(base_dir, target_path)), suffix
            )
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        resolved = F.when(segment == "/.", acc).when(
            segment == "/..", F.regexp_replace(acc, r"/[^/]*$", "")
        )
        return resolved.otherwise(F.concat(acc, segment))

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit("/[^/]*"), 0
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def _normalize_url(url: Column) -> Column:
    """Build a page key from the URL's host, path and query. Return null if there is no host."""
    host, path = (
        F.nullif(part, F.lit("")) for part in (extract_host(url), extract_path(url))
    )
    return F.concat(host, F.coalesce(path, F.lit("/")), _extract_url_part(url, 3))


@settled
def _resolve_url_decisions(
    urls: DataFrame, links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``url``, ``rule`` and ``blocked_by`` for each distinct URL that matches a rule or has a blocked alias."""
    links = materialize(
        links.select("url", resolve(F.col("url"), F.col("target")).alias("target"))
    )
    urls = materialize(
        urls.union(links.select(F.explode(F.array("url", "target"))))
        .dropna()
        .distinct()
    )
    matched = _match_rules(urls, rules)
    aliases = connected_components(
        links.select(
            *(_normalize_url(F.col(name)).alias(name) for name in links.columns)
        )
    )
    if aliases.isEmpty():
        return matched

    aliases = aliases.union(
        aliases.select(F.col("component").alias("node"), "component").distinct()
    )
    urls = (
        urls.join(matched, "url", "left")
        .withColumn("node", _normalize_url(F.col("url")))
        .dropna(subset="node")
    )
    urls = materialize(join_lookup(urls, aliases, ["node"], "left", small=False))
    linked = urls.dropna(subset="component")
    blocked = (
        linked.dropna(subset="blocked_by")
        .groupBy("component")
        .agg(F.min("blocked_by").alias("source"))
    )
    propagated = join_lookup(
        linked.filter("rule is null"), blocked, ["component"], small=False
    )
    return (
        urls.dropna(subset="rule")
        .select(*matched.columns)
        .union(propagated.select("url", "rule", "source"))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched URL with its highest-priority ``rule``, repeated in ``blocked_by`` if it is a block rule."""
    rule_url = F.concat(F.lit("://"), "rule")
    rules = rules.dropna(subset=["rule", "action"]).select(
        "rule",
        "action",
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("prefix"),
    )
    is_valid_action = F.col("action").isin("allow", "block")
    max_labels, all_valid = rules.agg(
        F.max(F.size(F.split("domain", r"\."))), F.every(is_valid_action)
    ).first()
    if all_valid is False:
        raise ValueError("the action of a rule is 'allow' or 'block'")
    parts = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    domains = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, (max_labels or 1) + 1)
        )
    )
    candidates = parts.select(
        "url", "path", F.explode(F.array_distinct(domains)).alias("domain")
    ).filter("domain != ''")
    matches = join_lookup(candidates, rules, ["domain"]).filter(
        F.startswith("path", "prefix")
    )
    priority = F.struct(
        F.length("rule"), (F.col("action") == "allow").alias("allows"), "rule"
    )
    best = matches.groupBy("url").agg(F.max(priority).alias("best"))
    return best.select(
        "url",
        "best.rule",
        F.when(~F.col("best.allows"), F.col("best.rule")).alias("blocked_by"),
    )
