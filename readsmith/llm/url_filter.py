"""Allow or block URLs by rules, and judge the rest with gradient-boosted trees.

The URLs that a rule decides are the labelled examples.  The trees see lexical
features alone: lengths, path depth, digit ratio, entropy, number of parameters,
and how common the path's suffix (such as ``html``) is.  They don't see the host's last label, not even in lengths or entropy: rules name domains, so
it would tell which rule decided an example, and all other URLs of that domain would be blocked with it.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readsmith.tables import checkpointed

#: Different labelled URLs that the trees are fitted to at most, half of them for each verdict, chosen by a hash.
SAMPLE = 20_000
#: Scores from which a URL without a rule is blocked.  Both verdicts weigh the same in training, so 0.5 means no evidence.
THRESHOLD = 0.7
TREES = 12
DEPTH = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty if there is no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and path, that fits the host or a parent domain and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    n = F.length(text)
    count = lambda c: (n - F.length(F.replace(text, c, F.lit("")))).cast("double")
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - count(c) / n * F.log2(count(c) / n))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of one URL without the last label of its host, by name; a null URL has those of an empty one."""
    host = F.regexp_replace(host, r"\.[^.]*$", "")
    url = F.regexp_replace(F.coalesce(url, F.lit("")), r"(://[^/?#]*)\.[^./?#]*", "$1")
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    return {"url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
            "depth": F.size(F.split(path, "/")) - 1, "labels": F.size(F.split(host, "\\.")), "digit_ratio": digits / F.greatest(F.lit(1), F.length(url)),
            "entropy": _entropy(url), "parameters": F.when(F.contains(url, F.lit("?")), F.length(url) - F.length(F.translate(url, "&", "")) + 1).otherwise(0)}


def judge_urls(pages: DataFrame, rules: dict[str, str], sample: int = SAMPLE, threshold: float = THRESHOLD, seed: int = 7) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null without one), ``verdict`` (``allow`` or ``block``) and the trees' ``score``.

    ``rules`` maps hosts with a path to a verdict.  Without rules, or without URLs that they decide, everything else is
    allowed; if they only ever decide one way, the rest is judged so too.  Null URLs have an empty host and path.
    Columns named like the added ones are replaced, and other columns are kept.
    """
    added = ("host", "path", "rule", "verdict", "score")
    kept = [c for c in pages.columns if c.lower() not in added]
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct(*kept).alias("kept"), "url", host.alias("host"), path.alias("path"))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("decided", verdict) \
        .withColumn("suffix", F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1)))
    suffixes = rows.groupBy("suffix").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("common"))

    def features(df: DataFrame) -> DataFrame:
        columns = lexical_features(F.col("url"), F.col("host"), F.col("path")) | {"suffix_common": F.col("common")}
        known = df.join(suffixes, "suffix").withColumns({f"_{n}": c.cast("double") for n, c in columns.items()})
        return VectorAssembler(inputCols=[f"_{n}" for n in columns], outputCol="features").transform(known)

    def examples(decision: str) -> DataFrame:
        """Different URLs with one verdict; copies of a URL count once."""
        urls = rows.where(F.col("decided") == decision).groupBy("url", "host", "path", "suffix").agg(F.lit(float(decision == "block")).alias("label"))
        return urls.orderBy(F.xxhash64("url"), "url").limit(sample // 2)

    chosen = checkpointed(features(examples("allow").unionByName(examples("block"))).select("features", "label").coalesce(4))
    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(sizes) < 2:
        judged = rows.withColumn("score", F.lit(1.0 if 1.0 in sizes else 0.0))
    else:
        weight = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, minInstancesPerNode=5, weightCol="weight", seed=seed).fit(chosen.withColumn("weight", weight))
        judged = trees.transform(features(rows)).withColumn("score", vector_to_array("probability")[1])
    return judged.withColumn("verdict", F.coalesce("decided", F.when(F.col("score") >= threshold, "block").otherwise("allow"))).select("kept.*", *added)
