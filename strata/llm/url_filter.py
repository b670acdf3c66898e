"""Allow or block URLs by host rules and, where none fits, by a learned model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Site names, written for this table, that a training corpus should not take text from: gambling, pills, adult
# content, advertising and link farms.
BLOCKED = """
casino-royal best-casino online-casino casino win-casino free-bets sport-bets bets-today poker-win slots-win
cheap-pills pills-online cheap-meds diet-pills cheap-viagra adult-video adult-chat xxx-adult free-xxx adult
ads-server track-ads ads click-track ad-track spam-links link-farm seo-farm spam buy-links
""".split()
# Ordinary site names.
ALLOWED = """
library university news museum weather recipes gardening history science software school city travel music health law
books cycling wiki parks theatre bakery maps art kitchen farmers sports shop radio winter tennis letters language
astronomy north river mountain harbour village market station bridge garden forest island valley orchestra cinema
painting poetry grammar physics chemistry biology medicine hospital railway airport sailing chess football climbing
photography architecture furniture clothing coffee restaurant hotel camping climate energy economy parliament court
culture heritage archive journal magazine podcast teacher student children family neighbours volunteers
""".split()
# What any site's URLs have around the name. Every name is labelled with each of these, so that they carry no weight.
BEFORE, AFTER = ["", "www.", "m.", "blog."], [".example.com", ".example.net", ".example.org"]
PATHS = ["", "/", "/en/12", "/de/3450.html", "/fr/78/", "/es/961"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to the path, in lower case, and the path without query and fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of the rules (host, path, verdict) that covers a URL, else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        rule, verdict = F.when(fits, rule_host + rule_path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def features(urls: DataFrame) -> DataFrame:
    """Adds hashed counts of the n-grams of host and path."""
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    grams_of = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(n)))
    grams = F.concat(*map(grams_of, GRAMS))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(urls.withColumn("grams", grams)).drop("grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table: host, path and label (1: block)."""
    shapes = [(before, after, PATHS[(i + k) % len(PATHS)]) for i, before in enumerate(BEFORE) for k, after in enumerate(AFTER)]
    rows = [(before + name + after, path, label) for label, names in ((1.0, BLOCKED), (0.0, ALLOWED)) for name in names
            for before, after, path in shapes]
    return spark.createDataFrame(rows, "host string, path string, label double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(maxIter=50, regParam=0.001).fit(features(labelled))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) of every page's ``url``.

    A null URL or one without ``://`` has an empty host and path; no rule fits
    it and the model judges it like any other.  Rules with equal length do not
    both fit one URL unless they are equal.  Columns other than ``page_id``
    and ``url`` are not read.
    """
    model = train(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path = host_and_path(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": verdict})
    scored = model.transform(features(split)).withColumn("block_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_probability")
