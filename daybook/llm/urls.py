"""Rule-based URL filtering that propagates blocks to URL aliases.

Redirects and canonical links indicate that two URLs refer to the same page. Each connected component
of that graph is a set of aliases. Blocking one alias blocks all that are not explicitly allowed.
"""

import re
import string
from collections.abc import Iterable
from contextlib import suppress
from html.parser import HTMLParser
from typing import Literal, NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column, alias_columns
from daybook.llm.batches import sanitize_utf8
from daybook.llm.components import connected_components
from daybook.operators.joins import join, lookup
from daybook.storage import Stage, materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts match outside the capture group, so tags inside them are skipped.
_HEAD_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_ALIAS_TAG_PATTERN = r"(?i)canonical|refresh|^base"
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame from a few rules so that Spark's optimizer knows it is small."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rows))


def extract_host(url: ColumnOrName) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#` (empty if absent)."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Return the text after the host up to `?` or `#` (empty if absent)."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per page with its id, `host`, `path`, `rule`, `verdict` and `blocked_alias`.

    `rules` has the schema of `Rule` and may be arbitrarily large. The longest matching rule sets the
    verdict, with ties going to `allow`. A URL with no matching rule is allowed unless a rule blocks
    one of its aliases, in which case `blocked_alias` is the lexicographically smallest such alias.

    Aliases come from the pages' canonical links and meta refresh tags, and from `redirects`, a crawl
    log of `source` and `target` URLs. Aliasing is symmetric and transitive, including through URLs
    that were not crawled. Scheme and fragment are ignored when comparing URLs.

    A URL that is null or has no `://` has an empty host and path, and no aliases. Null HTML has no
    links. Rules containing nulls are ignored, as are extra columns. Duplicate rows and null ids are
    preserved, and empty input produces empty output.
    """
    tags = F.regexp_extract_all(sanitize_utf8(html), F.lit(_HEAD_TAG_PATTERN))
    tags = F.filter(tags, lambda tag: tag.rlike(_ALIAS_TAG_PATTERN))
    with Stage.temporary(pages.sparkSession) as stage:
        pages = stage.keep(
            pages.select(
                *alias_columns(id=id_column, url=sanitize_utf8(url), tags=tags)
            )
        )
        rules, rule_metrics = stage.keep_and_measure(
            _rank_rules(rules), labels=F.max(F.size(F.split("domain", r"\.")))
        )
        max_labels = rule_metrics["labels"] or 1

        aliases = connected_components(_edges(pages, redirects), stage)
        blocked_components = (
            _with_matching_rule(
                aliases.withColumn("url", F.concat(F.lit("://"), "node")),
                rules,
                max_labels,
            )
            .filter("verdict = 'block'")
            .groupBy("component")
            .agg(F.min("node").alias("blocked_alias"))
        )
        blocked_aliases = join(aliases, blocked_components, "component").select(
            "node", "blocked_alias"
        )

        page_rules = _with_matching_rule(
            pages.drop("tags"), rules, max_labels
        ).withColumn("node", _normalize_url("url"))
        alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
        verdict = F.coalesce(
            "verdict", F.when(alias.isNull(), "allow").otherwise("block")
        )
        return materialize(
            lookup(page_rules, blocked_aliases, "node").select(
                F.col("id").alias(id_column),
                *alias_columns(
                    host="host",
                    path="path",
                    rule="rule",
                    verdict=verdict,
                    blocked_alias=alias,
                ),
            )
        )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(F.coalesce(as_column(url), F.lit("")), _URL_PATTERN, group)


def _lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: str) -> Column:
    """Strip the scheme and fragment to form a graph node id, or return null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's `domain`, `prefix` and priority struct `choice` (the highest wins)."""
    rules = rules.select(
        *alias_columns(verdict="verdict", domain=_lower_ascii("host"), prefix="path")
    )
    name = F.concat("domain", "prefix")
    is_allow = F.col("verdict") == "allow"
    priority = F.struct(
        *alias_columns(
            length=F.length(name), allows=is_allow, rule=name, verdict="verdict"
        )
    )
    return rules.dropna().select("domain", "prefix", priority.alias("choice"))


def _with_matching_rule(df: DataFrame, rules: DataFrame, max_labels: int) -> DataFrame:
    """Add the `host` and `path` of `url`, and the best matching `rule` and `verdict` (null if none).

    Each host is joined on its suffixes of up to `max_labels` domain labels, the most in any rule.
    """
    df = df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
    suffixes = [
        F.substring_index("host", ".", -count) for count in range(1, max_labels + 1)
    ]
    domains = df.select("host", "path", F.explode(F.array_distinct(F.array(*suffixes))))
    best_matches = (
        join(domains.toDF("host", "path", "domain"), rules, "domain")
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max("choice").alias("choice"))
        .select("host", "path", "choice.rule", "choice.verdict")
    )
    return lookup(df, best_matches, ["host", "path"])


def _edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    targets = F.udf(_extract_alias_urls, "array<string>", useArrow=True)("url", "tags")
    edges = pages.filter(F.size("tags") > 0).select(
        *alias_columns(source="url", target=F.explode(targets))
    )
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    return edges.select(
        *alias_columns(source=_normalize_url("source"), target=_normalize_url("target"))
    )


class _AliasTagParser(HTMLParser):
    """Collects canonical link and meta refresh targets, along with the first base URL."""

    def __init__(self):
        super().__init__()
        self.base, self.references = "", []

    def handle_starttag(self, tag, attrs):
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.references.append(attributes.get("href"))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if target_match := _REFRESH_TARGET.match(attributes.get("content", "")):
                self.references.append(target_match[1].strip())


def _extract_alias_urls(url, tags):
    """Return the absolute URLs referenced by a page's tags, skipping invalid references."""
    parser, urls = _AliasTagParser(), []
    for tag in tags or ():
        parser.feed(f"<{tag}>")
        parser.reset()
    for reference in filter(None, parser.references):
        with suppress(ValueError):
            urls.append(urljoin(urljoin(url or "", parser.base), reference))
    return urls
