"""Filter pages by URL rules and by the reputation of their hosts.

A host's share of good pages is estimated by empirical Bayes: the labelled pages of all hosts of a
registered domain give the prior for each of them, the domains of a suffix the prior for a domain,
and all pages the prior for a suffix.  How strongly a level draws towards the one above follows
from how much its members differ (a beta-binomial fit by moments).  A page is blocked only if even
the upper bound of its host's posterior lies below the share of good pages that is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import look_up, table
from salesmart.operators.materialize import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, path) of the standing rules for crawled pages.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Suffixes of two labels under which strangers register their domains: the common ones of countries and of site hosters.
LONG_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "edu.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.jp", "ne.jp", "or.jp",
                 "co.kr", "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "com.tw", "com.hk", "com.sg", "co.il", "co.id",
                 "github.io", "gitlab.io", "blogspot.com", "wordpress.com", "netlify.app", "vercel.app", "pages.dev", "herokuapp.com")
#: Standard deviations from the posterior mean to its upper bound, and the least share of good pages.
DEVIATIONS, LEAST_GOOD = 2.0, 0.5


def url_host(url: Column) -> Column:
    """What follows the first "://" up to a slash, question mark, hash or the end, A-Z lower-cased."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    found = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.when(F.instr(url, "://") > 0, found).otherwise("")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def url_document(url: Column) -> Column:
    """The id of the document that a page shows: the number that its path ends with, as in /en/12.html, or null."""
    return F.regexp_extract(url_path(url), r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits the host, or a parent domain, and the path's start."""
    rule = verdict = None
    for action, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path) if rule is None else rule.when(fits, rule_host + rule_path)
        verdict = F.when(fits, action) if verdict is None else verdict.when(fits, action)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host: (host, labelled, mean, upper).

    outcomes: (host, good), one row per page, hosts without a port; good is 1, 0 or null for pages without a label, whose
    hosts are estimated too.  Pages are summed per host before anything else is joined.
    """
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), 2), ".")
    suffix = F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.element_at(labels, -1))
    above = F.size(F.split(suffix, r"\."))  # a domain has one label more than its suffix
    hosts = materialize(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("g"))
                        .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - above), above + 1), "."))
                        .withColumn("suffix", suffix).withColumn("world", F.lit("")))
    levels = ["world", "suffix", "domain", "host"]
    total = hosts.agg(F.sum("g"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    parents = hosts.select("world").distinct().withColumn("mean", F.lit(overall))
    for above, level in zip(levels, levels[1:], strict=False):
        members = (hosts.groupBy(above, level).agg(F.sum("n").alias("n"), F.sum("g").alias("g"))
                   .join(parents.select(above, F.col("mean").alias("prior")), above))
        # members of one parent vary more than by chance by this correlation of their pages
        spread = F.sum((F.col("g") - F.col("n") * F.col("prior")) ** 2 / F.nullif("n", F.lit(0))
                       / (F.col("prior") * (1 - F.col("prior"))))
        found = members.where("n > 0").agg(spread, F.count("*"), F.sum("n")).first()
        extra = (found[2] or 0) - found[1]
        correlation = min(0.5, max(0.001, ((found[0] or 0) - found[1]) / extra)) if extra > 0 else 0.1
        strength = F.lit(1 / correlation - 1)
        parents = members.select(level, "n", ((F.col("g") + strength * F.col("prior")) / (F.col("n") + strength)).alias("mean"),
                                 (F.col("n") + strength).alias("weight"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return parents.select("host", F.col("n").alias("labelled"), "mean",
                          F.least(F.lit(1.0), F.col("mean") + DEVIATIONS * deviation).alias("upper"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                least_good: float = LEAST_GOOD, id_col: str = "page_id", url_col: str = "url",
                label_id: Column | None = None) -> DataFrame:
    """Judge every page by its URL: (id, host, path, rule, verdict, reputation).

    labels: (id, good), at most one row per id.  label_id: the id that a page's label has, if it
    isn't the page's own; pages where it is null have no label.  A rule's verdict comes first; pages
    that no rule fits are blocked if the upper bound of their host's reputation is below `least_good`.

    A null URL, or one without "://", has an empty host and path; such pages share the reputation
    of the empty host.  Repeated rows are judged alike.  Ids may be null.  Only the two named
    columns, and those of `label_id`, are read.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), (F.col(id_col) if label_id is None else label_id).alias("label_id"),
                          url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.select("id", "label_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    parsed = parsed.withColumn("site", F.regexp_replace("host", r":\d*$", ""))
    known = labels.toDF("label_id", "good").where("label_id is not null")
    # pages without an id for their label would all meet in one task of the join
    outcomes = parsed.where("label_id is not null").join(known, "label_id", "left").select(F.col("site").alias("host"), "good").union(
        parsed.where("label_id is null").select("site", F.lit(None).alias("good")))
    judged = look_up(parsed, materialize(host_reputation(outcomes).select(F.col("host").alias("site"), "mean", "upper")), "site")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, own).alias("verdict"), F.col("mean").alias("reputation"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Which crawled pages may be used, by rule or by the labels of the documents that their host's pages show.

    A document is good if its quality is and it isn't toxic.
    """
    labels = table(spark, sf_dir, "labels").groupBy("doc_id").agg(
        F.min(F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))).alias("good"))
    return filter_urls(table(spark, sf_dir, "pages"), labels, label_id=url_document(F.col("url")))
