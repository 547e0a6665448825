"""Allow or block addresses: by rules where one fits, else by a learnt verdict.

Rules name a host with its subdomains and the start of a path.  Addresses that
no rule fits are judged by gradient-boosted trees over how the address is
written: its length, depth, digits, entropy, parameters, and how often
labelled addresses with the same ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators.joins import broadcast_if_bounded
from snapfold.work import WorkTables

#: Host, path and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Words in host names that mark an address as unwanted, for labelling.
UNWANTED = ["casino", "pills", "spam", "viagra", "betting", "porn", "warez", "payday"]

FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "longest_label", "blocked_share"]
#: Most labelled addresses that the trees are fitted to, taken by hash.
MAX_TRAINING = 50_000
TREES = 20
DEPTH = 4
#: Parts that labelled hosts are dealt into; an ending's share comes from the other parts.
FOLDS = 5
#: Labelled addresses that the overall share counts for in an ending's share.
PRIOR = 20.0


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _ending(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _written(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """How an address is written, as numbers."""
    length = F.length(url)
    count = lambda text, char: F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
    chars = F.array_distinct(F.split(url, ""))
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(chars, F.lit(0.0), lambda acc, c: F.when(share(c) > 0, acc - share(c) * F.log2(share(c))).otherwise(acc))
    return {
        "length": length,
        "host_length": F.length(host),
        "depth": count(path, "/"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
        "labels": count(host, "."),
        "hyphens": count(host, "-"),
        "longest_label": F.array_max(F.transform(F.split(host, r"\."), F.length)),
    }


def _fold(host: Column) -> Column:
    return F.pmod(F.xxhash64(host), F.lit(FOLDS)).cast("int")


def ending_shares(labelled: DataFrame, blocked: float) -> DataFrame:
    """(ending, fold, blocked_share): how much of each ending is blocked outside each fold.

    Fold -1 leaves nothing out, for addresses whose label is not known.
    """
    host = host_of(F.col("url"))
    parts = labelled.groupBy(_ending(host).alias("ending"), _fold(host).alias("fold")).agg(
        F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n")
    )
    part = F.struct("fold", "bad", "n")
    endings = parts.groupBy("ending").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.collect_list(part).alias("parts"))
    nothing = F.struct(F.lit(-1).alias("fold"), F.lit(0.0).alias("bad"), F.lit(0).cast("bigint").alias("n"))
    out = endings.select("ending", "bad", "n", F.explode(F.concat("parts", F.array(nothing))).alias("out"))
    share = (F.col("bad") - F.col("out.bad") + PRIOR * blocked) / (F.col("n") - F.col("out.n") + PRIOR)
    return out.select("ending", "out.fold", share.alias("blocked_share"))


def with_features(urls: DataFrame, endings: DataFrame, blocked: float, known: bool = False) -> DataFrame:
    """Add the columns of FEATURES; ``endings`` comes from ending_shares.

    With ``known``, the addresses are labelled ones, and their own labels have
    no part in the share of their ending.
    """
    url = F.coalesce("url", F.lit(""))
    numbers = {k: c.cast("double").alias(k) for k, c in _written(url, host_of(url), path_of(url)).items()}
    fold = _fold(host_of(url)) if known else F.lit(-1)
    out = urls.select("*", *numbers.values(), _ending(host_of(url)).alias("ending"), fold.alias("fold"))
    return out.join(endings, ["ending", "fold"], "left").fillna(blocked, ["blocked_share"])


def label_by_host(urls: DataFrame) -> DataFrame:
    """(url, label) of the distinct addresses with a host; 1 if it names something unwanted."""
    host = host_of(F.col("url"))
    return urls.select("url", host.rlike("|".join(UNWANTED)).cast("double").alias("label")).where(host != "").distinct()


def judge_urls(spark: SparkSession, pages: DataFrame, labelled: DataFrame, id_column: str = "page_id") -> DataFrame:
    """A verdict for every ``url`` of ``pages``.

    ``labelled`` has (url, label), 1 for addresses to block.  Returns
    (``id_column``, host, path, rule, verdict, score); rule is null where none
    fits, and score is the learnt probability that the address should be
    blocked.  Null addresses and those without ``://`` have an empty host and
    path.  Rows are judged one by one, so repeated rows get equal verdicts,
    however long their address.  If all labels agree, the learnt verdict is that label; without any
    labels it is allow.
    """
    work = WorkTables(spark, "url-filter")
    pages = work.store(pages.select(id_column, "url"), "urls")
    labelled = work.store(labelled.select("url", "label"), "labelled")
    rows, blocked = labelled.agg(F.count(F.lit(1)), F.avg("label")).first()
    blocked = blocked or 0.0
    endings = broadcast_if_bounded(ending_shares(labelled, blocked))
    described = with_features(pages, endings, blocked)
    if 0 < blocked < 1:
        taken = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < (1 << 20) * min(1.0, MAX_TRAINING / rows)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        training = work.store(with_features(labelled.where(taken), endings, blocked, known=True).select("label", *FEATURES), "training")
        trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectors.transform(training))
        described = trees.transform(vectors.transform(described))
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(float(blocked))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = described.select(id_column, host.alias("host"), path.alias("path"), score.alias("score"))
    rule = fitting_rule(F.col("host"), F.col("path"))
    learnt = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select(id_column, "host", "path", rule["rule"].alias("rule"), F.coalesce(rule["verdict"], learnt).alias("verdict"), "score")
