"""Judges web addresses: by rules where one fits, else by what the address looks like.

A rule names a host and the start of a path, and fits that host and its subdomains.
Addresses that a rule decides are the labelled examples from which gradient-boosted
trees learn to judge all others, from lexical features alone: no page is fetched or
read. Everything runs as column expressions and Spark ML; of the table that is judged
only the address column is looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.staging import Staging, small_side

ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_URLS = 50_000
TREES = 20
DEPTH = 4
#: An ending with few labelled addresses counts as if it had so many more of the usual mix.
USUAL_MIX = 20.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: What is read from the address itself; the statistics of its endings join them.
LEXICAL = [
    "length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "host_digit_ratio",
    "hyphens", "entropy", "parameters", "has_fragment", "is_secure",
]
#: The host's last label and the file extension of the path.
ENDINGS = ["domain", "extension"]
FEATURES = [*LEXICAL, *(f"{e}_{s}" for e in ENDINGS for s in ("blocked", "known"))]


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for NULL or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and the longest rule that fits each: ``rule`` and its ``decision``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Both are NULL where no rule fits.
    Of equally long rules the one with the longer host wins, then the one that blocks.
    Rules meet distinct hosts first, so a host with most of the addresses costs one row.
    """
    stated = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.col("host").alias("ending"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
            (F.col("verdict") == BLOCK).alias("blocks"), "path", F.concat("host", "path").alias("rule"), "verdict",
        ).alias("stated"),
    )
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = (
        urls.select("host").distinct().select("host", F.explode(endings).alias("ending"))
        .join(small_side(stated), "ending").groupBy("host").agg(F.collect_list("stated").alias("stated"))
    )
    fits = F.array_max(F.filter("stated", lambda r: F.startswith(F.col("path"), r["path"])))
    return (
        urls.join(small_side(hosts), "host", "left").withColumn("fit", fits)
        .select(*urls.columns, F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("decision"))
    )


def _count(text: Column, of: str) -> Column:
    """Occurrences of any of the characters ``of``."""
    return F.length(text) - F.length(F.translate(text, of, ""))


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Adds ``LEXICAL`` and the two ``ENDINGS`` to rows with ``url``, ``host`` and ``path``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.length(url)
    share = lambda text: _count(text, "0123456789") / F.greatest(F.length(text), F.lit(1))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)

    def add(total: Column, character: Column) -> Column:
        n = size - F.length(F.replace(url, character, F.lit("")))
        return total + n * F.log2(n)

    entropy = F.log2(size) - F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), add) / size
    found = {
        "length": F.log1p(size), "host_length": F.length(host), "path_length": F.log1p(F.length(path)),
        "host_depth": _count(host, "."), "path_depth": _count(path, "/"),
        "digit_ratio": share(url), "host_digit_ratio": share(host), "hyphens": _count(host, "-_"),
        "entropy": F.when(size > 0, entropy).otherwise(0.0),
        "parameters": F.when(query != "", _count(query, "&;") + 1).otherwise(0),
        "has_fragment": F.contains(url, F.lit("#")), "is_secure": F.startswith(F.lower(url), F.lit("https:")),
    }
    return urls.withColumns({name: c.cast("double") for name, c in found.items()}).withColumns({
        "domain": F.regexp_extract(host, r"([^.:]*)(:\d*)?$", 1),
        "extension": F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
    })


@dataclass
class UrlModel:
    """Blocked share and number of labelled addresses per ending, and the trees that use them.

    Without ``trees`` every address has the chance ``usual``: all labels were equal, or there were none.
    """

    usual: float
    endings: dict[str, DataFrame]
    trees: GBTClassificationModel | None

    def features(self, urls: DataFrame) -> DataFrame:
        rows = with_lexical_features(urls)
        for ending, known in self.endings.items():
            rows = rows.join(known, ending, "left").fillna({f"{ending}_blocked": self.usual, f"{ending}_known": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``url``, ``host``, ``path``) with ``chance_blocked``, from 0 to 1."""
        if not self.trees:
            return urls.withColumn("chance_blocked", F.lit(self.usual))
        scored = self.trees.transform(self.features(urls))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("chance_blocked"))


def fit_urls(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> UrlModel:
    """Trees learned from ``labelled``: ``url``, ``host``, ``path`` and ``label`` (1 for blocked, 0 for allowed).

    The statistics of endings count all labelled addresses. The trees learn from all of
    them or, if there are more, from the ``max_urls`` with the smallest hash. Rows
    without an address or a label are ignored.
    """
    stage = Staging(labelled.sparkSession)
    labelled = labelled.where("url IS NOT NULL AND label IN (0, 1)").select("url", "host", "path", F.col("label").cast("double"))
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).first()
    if not total.n or total.share in (0.0, 1.0):
        return UrlModel(total.share or 0.0, {}, None)
    endings = {}
    for ending in ENDINGS:
        counts = with_lexical_features(labelled).groupBy(ending).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked"))
        endings[ending] = small_side(stage.table(counts.select(
            ending, ((F.col("blocked") + USUAL_MIX * total.share) / (F.col("n") + USUAL_MIX)).alias(f"{ending}_blocked"),
            F.log1p("n").alias(f"{ending}_known"),
        ), f"url-{ending}"))
    model = UrlModel(total.share, endings, None)
    chosen = labelled.orderBy(F.xxhash64("url"), "url", "label").limit(max_urls)
    examples = stage.table(model.features(chosen).select("features", "label"), "url-examples")
    model.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=7).fit(examples)
    return model


def judge_urls(pages: DataFrame, rules: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> DataFrame:
    """``page_id, host, path, rule, verdict, chance_blocked`` of every row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is the decision of the longest fitting rule; where none fits, ``rule`` is
    NULL and the trees decide, ``block`` from a chance of one half. A NULL address has an
    empty host and path and is judged like an empty one. Repeated rows stay, and other
    columns are ignored. If the rules decide no address, or decide all alike, the rest
    gets that same verdict (``allow`` without any).
    """
    host, path = split_url("url")
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
    ruled = Staging(pages.sparkSession).table(fitting_rules(urls, rules), "urls")
    labelled = ruled.where("decision IS NOT NULL").withColumn("label", (F.col("decision") == BLOCK).cast("int"))
    learned = F.when(F.col("chance_blocked") >= 0.5, BLOCK).otherwise(ALLOW)
    return fit_urls(labelled, max_urls).score(ruled).select(
        "page_id", "host", "path", "rule", F.coalesce("decision", learned).alias("verdict"), "chance_blocked"
    )
