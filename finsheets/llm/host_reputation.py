"""Blocks web hosts by rules and by the reputation of their labelled pages.

A host with few labelled pages says little by itself.  Its share of bad pages
is therefore shrunk towards that of its registered domain, the domain's
towards its suffix and the suffix's towards the whole web, each by a
beta-binomial prior whose strength is estimated from how much hosts, domains
and suffixes really differ.  A host is blocked when even the lower bound of
its share of bad pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.tables import read

#: Verdict, host and path of each rule; a rule holds for the host's subdomains and for paths that start with its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
#: Suffixes of two labels under which names are registered; every other suffix has one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                      "com.cn", "com.mx", "com.tr", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")
BAD_SHARE = 0.5
DEVIATIONS = 1.645


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | F.endswith(host, F.lit("." + r[1]))) & F.startswith(path, F.lit(r[2]))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict")))
                        for r in longest_first])


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it."""
    labels = F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES), -3).otherwise(-2)
    return F.when(labels == -3, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def shrink(groups: DataFrame, parent: str) -> DataFrame:
    """Adds the posterior ``mean`` and ``strength`` to groups with ``n, bad`` and their ``parent``'s mean.

    How far groups differ from their parents beyond chance gives the
    correlation within a group, and with it the weight of the prior.
    """
    m = F.col(parent)
    excess, room = groups.agg(
        F.sum((F.col("bad") - F.col("n") * m) ** 2 - F.col("n") * m * (1 - m)),
        F.sum(F.col("n") * (F.col("n") - 1) * m * (1 - m))).first()
    correlation = min(0.99, max(0.001, (excess or 0.0) / room if room else 0.001))
    prior = (1 - correlation) / correlation
    return (groups.withColumn("strength", F.col("n") + F.lit(prior))
            .withColumn("mean", (F.col("bad") + m * prior) / F.col("strength")))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, bad_share, at_least`` for every distinct ``host``.

    ``outcomes`` has a ``host`` and a ``bad`` of 0 or 1 for each labelled page (null: not labelled).
    ``at_least`` is the lower bound of the posterior share of bad pages.
    Hosts without labelled pages inherit their domain's or suffix's share.
    """
    counts = (outcomes.where("host is not null and bad is not null").groupBy("host")
              .agg(F.count("bad").alias("n"), F.sum("bad").alias("bad")))
    known = (hosts.select("host").where("host is not null").distinct().join(counts, "host", "left")
             .select("host", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad"),
                     domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix")))
    total, bad = known.agg(F.sum("n"), F.sum("bad")).first()
    everywhere = ((bad or 0) + 0.5) / ((total or 0) + 1.0)
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = shrink(known.groupBy("suffix").agg(*sums).withColumn("all", F.lit(everywhere)), "all")
    domains = shrink(known.groupBy("suffix", "domain").agg(*sums)
                     .join(suffixes.select("suffix", F.col("mean").alias("suffix_mean")), "suffix"), "suffix_mean")
    judged = shrink(known.join(domains.select("suffix", "domain", F.col("mean").alias("domain_mean")),
                               ["suffix", "domain"]), "domain_mean")
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return judged.select("host", F.col("mean").alias("bad_share"),
                         (F.col("mean") - F.lit(DEVIATIONS) * spread).alias("at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules=RULES, bad_share: float = BAD_SHARE) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A null url, or one without ``://``, has an empty host and path and is judged like an unknown host.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    ruled = urls.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = host_reputation(urls, outcomes).select(
        "host", F.when(F.col("at_least") > bad_share, "block").otherwise("allow").alias("by_reputation"))
    return (ruled.join(verdicts, "host", "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", "by_reputation").alias("verdict")))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``host, bad``: a page whose path ends in the number of a labelled document has that document's label.

    Pages of low quality and toxic pages are bad.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    numbered = pages.select(host_of(F.col("url")).alias("host"), F.try_to_number(number, F.lit("9" * 18))
                            .cast("long").alias("doc_id"))
    bad = labels.groupBy("doc_id").agg(
        F.max(F.greatest(1 - F.col("quality"), F.col("toxic"))).cast("int").alias("bad"))
    return numbered.join(bad, "doc_id").select("host", "bad")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every url of ``pages``, with reputations learned from ``labels``."""
    pages = read(spark, folder, "pages")
    return judge_urls(pages, labelled_pages(pages, read(spark, folder, "labels")))
