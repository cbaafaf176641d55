"""URL filter: rules on hosts and paths, and for all other URLs a logistic regression on character n-grams.

Everything that runs over the URLs is a column expression.  The model is fitted on a small table
of labelled URLs; its features are computed by the same expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed to, and the n-gram lengths.
BUCKETS, GRAMS = 4096, (3, 4)

#: Labelled tables may have this many rows; the model is fitted on the driver.
MAX_LABELLED = 10_000

#: Words of ordinary sites, and words of gambling, adult, pharmacy, loan, advertising and link-farm sites.
ALLOWED_WORDS = """about academy animals archive art atlas bakery bank bicycle biology books bread bridge camera chess children church cinema city climate
 coffee college county course dance design dictionary doctor earth energy essay events family farmers film fishing flowers football forest forum garden
 geography grammar guitar harbour health heritage history hiking hospital hotel house island journal kitchen language lawyer letters library lighthouse
 magazine maps market medicine memory mountain museum music nature news northern observatory ocean opera orchard painting parish people philosophy photo
 physics piano pottery project radio railway recipes research river sailing school science society southern sports station stories student theatre thread
 tourism town transport travel university valley village violin water weather western wiki winter women writers""".split()
BLOCKED_WORDS = """ad-clicks ad-server ads adult affiliate backlinks banner-ads betting bets bingo bitcoin-doubler bonus cams casino cheap-meds cialis clickbait
 crypto-profit diet-pills doorway erotic escort fake-watches fast-cash forex-signals free-money free-spins gambling get-rich hookup hot-deals jackpot
 keygen link-farm lottery malware miracle-cure naked nude online-casino payday-loans pharma-discount pills poker popunder porn replica roulette seo-links sex
 sexcams slots spam sportsbet steroids tracking-pixel traffic-exchange viagra warez webcam-girls win-big xxx""".split()

#: Parts that both kinds of URL share, so that none of them counts.
_SUBDOMAINS, _ENDINGS = ("", "www.", "m.", "blog.", ""), ("com", "net", "org")
_PATHS = ("/", "/en/{n}", "/de/{n}.html", "/fr/{n}/", "/es/{n}", "/{word}", "/{word}/{n}", "/2024/05/{word}", "/en/{word}.html", "/page/{n}")


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_features(host: Column, path: Column) -> Column:
    """Hash buckets of the distinct character n-grams of host and path; the two have n-grams of their own."""
    def grams(part: Column, n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(part) - n + 1, F.lit(1)))
        return F.transform(places, lambda i: F.pmod(F.xxhash64(F.substring(part, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))

    parts = F.concat(F.lit("^"), host, F.lit("$")), F.concat(F.lit("/>"), path, F.lit("$"))
    return F.array_distinct(F.concat(*(grams(part, n) for part in parts for n in GRAMS)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``(url, label)``, the label 1.0 for URLs to block.

    Its URLs are invented: every word names some hosts, by itself and with other words of its kind.
    """
    rows = []
    for label, words, partners in ((0.0, ALLOWED_WORDS, 3), (1.0, BLOCKED_WORDS, 4)):
        for i, word in enumerate(words):
            for k in range(partners):
                other = words[(i + 7 * k * k + k) % len(words)]
                host, n = (word, f"{word}-{other}", f"{other}{word}", f"my{word}")[k], i + k
                path = _PATHS[n % len(_PATHS)].format(word=other, n=37 * n % 9000)
                rows.append((f"https://{_SUBDOMAINS[n % len(_SUBDOMAINS)]}{host}.{_ENDINGS[n % len(_ENDINGS)]}{path}", label))
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_weights(labelled: DataFrame, steps: int = 1000, rate: float = 8.0, decay: float = 2e-4) -> list[float]:
    """Weights per hash bucket, the bias last, by gradient descent on ``(url, label)``; rows with a null count for nothing."""
    rows = labelled.where("url is not null and label is not null").select(
        url_features(url_host("url"), url_path("url")).alias("f"), "label").orderBy("label", "f").limit(MAX_LABELLED + 1).collect()
    if len(rows) > MAX_LABELLED:
        raise ValueError(f"the labelled table has over {MAX_LABELLED} rows")
    weights = np.zeros(BUCKETS + 1)
    if rows:
        bucket, row = np.concatenate([r.f for r in rows]), np.repeat(np.arange(len(rows)), [len(r.f) for r in rows])
        label, size = np.array([r.label for r in rows]), np.array([len(r.f) for r in rows]) ** -0.5
    for _ in range(steps if rows else 0):
        total = np.bincount(row, weights[bucket], len(rows)) * size + weights[-1]
        miss = (1 / (1 + np.exp(-total)) - label) / len(rows)
        slope = np.append(np.bincount(bucket, (miss * size)[row], BUCKETS), miss.sum())
        weights -= rate * (slope + decay * np.append(weights[:-1], 0))
    return weights.tolist()


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None, id_col: str = "page_id",
                url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """``(id_col, host, path, rule, verdict, score)`` per row.

    ``rules`` are (``allow`` or ``block``, host, path): a rule fits its host and all subdomains where the path
    begins with the rule's; the longest host and path together wins, of equally long ones the first.  Without a fitting rule the rule is null and the
    model decides: ``block`` from ``threshold`` on.  ``score`` is the model's probability for ``block``.
    Null URLs and those without ``://`` have empty host and path and are judged by the model too.  Other columns are left out,
    so their names cannot clash.
    """
    weights = fit_url_weights(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    table = F.expr(f"array({', '.join(f'{w!r}D' for w in weights[:-1])})")
    parts = pages.select(id_col, url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, path in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    features = url_features(F.col("host"), F.col("path"))
    total = F.aggregate("f", F.lit(0.0), lambda t, i: t + F.element_at(table, i + 1))
    scored = parts.withColumn("f", features).select(
        id_col, "host", "path", rule.alias("rule"), verdict.alias("verdict"),
        (1 / (1 + F.exp(-F.lit(weights[-1]) - total / F.sqrt(F.size("f"))))).alias("score"))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")))
