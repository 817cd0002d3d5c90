"""URL allow and block rules, with blocks propagated through redirects and canonical links."""

import html
import re
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.llm import urls
from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import ascii_lower
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize, scratch_scope

# Also match comments and scripts, so that tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|(<(?:link|meta)\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>)"""
)
_ALIAS_WORDS = "(?i)canonical|refresh"
_ATTRIBUTE = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
)
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, allow: Iterable[str], block: Iterable[str]
) -> DataFrame:
    """Rules (`action`, `host`, `path`) from patterns such as 'net/' or 'example.com/de/'."""
    patterns = [("allow", rule) for rule in allow] + [("block", rule) for rule in block]
    rows = []
    for action, pattern in patterns:
        host, slash, rest = pattern.partition("/")
        rows.append({"action": action, "host": host, "path": slash + rest})
    schema = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's `host`, `path`, matching `rule`, `verdict` and `blocked_alias`.

    A URL that matches a rule gets that rule's verdict, so an explicit allow is never overridden.
    Any other URL is blocked if it is an alias of a URL blocked by a rule, and allowed otherwise.
    Aliases are connected transitively, in either direction, by the pages' canonical links and meta
    refresh redirects and by the crawler's `redirects` (`source`, `target`). They need not have been
    crawled. For an inherited block, `blocked_alias` is the lexicographically first blocked alias.

    A null or malformed URL has an empty host and path, no rule and no aliases. Duplicate pages are
    preserved, other columns are ignored, and an empty rule table allows everything.
    """
    links = declared_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    parsed_urls = pages.select(
        "page_id",
        urls.host("url").alias("host"),
        urls.path("url").alias("path"),
        urls.address("url").alias("node"),
    )
    matcher = _RuleMatcher(rules)
    with scratch_scope(pages.sparkSession) as materialize_result:
        blocked_aliases = materialize_result(_aliases_of_blocked(links, matcher))
    joined = lookup_join(matcher.with_best_fit(parsed_urls), blocked_aliases, ["node"])
    blocked_alias = F.when(
        F.col("action").isNull(), F.regexp_replace("blocked", "^://", "")
    )
    verdict = F.coalesce(
        "action", F.when(blocked_alias.isNull(), "allow").otherwise("block")
    )
    verdict_columns = verdict.alias("verdict"), blocked_alias.alias("blocked_alias")
    return joined.select("page_id", "host", "path", "rule", *verdict_columns)


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract the `source` and absolute `target` of every canonical link and meta refresh."""
    tags = pages.filter(F.col("html").rlike(_ALIAS_WORDS)).select(
        F.col("url").alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(_LINK_OR_META))).alias("tag"),
    )

    @F.arrow_udf(StringType())
    def resolve_targets(sources: pa.Array, html_tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_alias_target, sources.to_pylist(), html_tags.to_pylist()), pa.string()
        )

    candidate_tags = tags.filter(
        F.col("tag").rlike(_ALIAS_WORDS) & F.col("source").isNotNull()
    )
    target_url = resolve_targets(F.make_valid_utf8("source"), F.make_valid_utf8("tag"))
    return candidate_tags.select("source", target_url.alias("target"))


class _RuleMatcher:
    """Matches URLs to rules using equi-joins, which scale to any number of rules per host."""

    def __init__(self, rules: DataFrame):
        self._rules = materialize(
            rules.filter(F.col("action").isin("allow", "block") & (F.col("host") != ""))
            .groupBy(
                ascii_lower(F.col("host")).alias("domain"),
                F.coalesce("path", F.lit("")).alias("prefix"),
            )
            .agg(F.min("action").alias("action"))
        )
        lengths = F.collect_set(F.length("prefix")).alias("lengths")
        self._prefix_lengths = materialize(self._rules.groupBy("domain").agg(lengths))
        max_labels = F.max(F.size(F.split("domain", r"\.")))
        self._most_labels = self._prefix_lengths.agg(max_labels).first()[0] or 1

    def with_best_fit(self, df: DataFrame) -> DataFrame:
        """Add the longest `rule` matching each row's `host` and `path`, and its `action`.

        A rule matches its host and all subdomains, by path prefix. Allow takes precedence between
        rules of equal length. Each row's candidates are reduced map-side before the only shuffle.
        """
        domains = [
            F.substring_index("host", ".", -n) for n in range(1, self._most_labels + 1)
        ]
        # The null domain never matches. It preserves unmatched rows and counts duplicate rows.
        by_domain = df.withColumn("domain", F.explode(F.array(F.lit(None), *domains)))
        by_prefix = lookup_join(by_domain, self._prefix_lengths, ["domain"]).withColumn(
            "prefix",
            F.explode_outer(
                F.transform("lengths", lambda length: F.left("path", length))
            ),
        )
        rule = F.concat("domain", "prefix")
        sort_key = F.struct(-F.length(rule), "action", rule.alias("rule"))
        best_matches = (
            lookup_join(by_prefix, self._rules, ["domain", "prefix"])
            .groupBy(*df.columns)
            .agg(
                F.min(F.when(F.col("action").isNotNull(), sort_key)).alias("best"),
                F.count_if(F.col("domain").isNull()).cast("int").alias("n_rows"),
            )
        )
        with_duplicates = best_matches.withColumn(
            "best", F.explode(F.array_repeat("best", "n_rows"))
        )
        return with_duplicates.select(*df.columns, "best.rule", "best.action")


def _aliases_of_blocked(links: DataFrame, matcher: _RuleMatcher) -> DataFrame:
    """Return each `node` whose component contains a blocked address, with the minimum such address."""
    components = connected_components(
        materialize(links)
        .select(urls.address("source"), urls.address("target"))
        .toDF("a", "b")
    )
    parsed_urls = components.withColumns(
        {"host": urls.host("node"), "path": urls.path("node")}
    )
    blocked = matcher.with_best_fit(parsed_urls).filter(F.col("action") == "block")
    min_blocked = materialize(
        blocked.groupBy("component").agg(F.min("node").alias("blocked"))
    )
    return lookup_join(components, min_blocked, ["component"], "inner").select(
        "node", "blocked"
    )


def _alias_target(source: str, tag: str) -> str | None:
    attributes = {
        name.lower(): html.unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(tag)
    }
    target = None
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        refresh_match = _REFRESH_TARGET.match(attributes.get("content", ""))
        target = refresh_match and refresh_match[1]
    try:
        return urljoin(source, target.strip()) if target else None
    except ValueError:
        return None
