"""URL filter: allow and block rules, and gradient-boosted trees for the URLs that no rule covers.

The trees see lexical features only: lengths, depth, shares of digits and signs, entropy, parameter counts, and how
often labelled URLs with the same host suffix, path beginning or host word were blocked. They are trained on labelled URLs, for
which the URLs that a rule decides can serve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.session import durable


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host``, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[Rule], field: str) -> Column:
    """The ``name`` or ``verdict`` of the longest rule that fits the columns host and path; null if none does."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.lit(getattr(r, field))) for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


#: What URLs are grouped by for the shares of blocked URLs.
GROUPS = {
    "suffix": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "section": "regexp_extract(path, '^/[^/]*', 0)",
    "name": "substring_index(substring_index(host, '.', -3), '.', 1)",
}
NUMBERS = ("host_length", "path_length", "depth", "labels", "digits", "signs", "parameters", "entropy", "fragment")


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` (with host and path) and its lexical features, in the columns NUMBERS and GROUPS."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - (
        F.size(F.filter(letters, lambda x: x == c)) / length) * F.log2(F.size(F.filter(letters, lambda x: x == c)) / length))
    query = F.when(F.instr(text, "?") > 0, F.substring_index(F.substring_index(text, "#", 1), "?", -1))
    counted = {
        "host_length": F.length("host"), "path_length": F.length("path"), "depth": F.size(F.split("path", "/")) - 1,
        "labels": F.size(F.split("host", "[.]")), "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / length,
        "signs": F.length(F.regexp_replace(text, "[a-zA-Z0-9]", "")) / length,
        "parameters": F.coalesce(F.size(F.split(query, "&")), F.lit(0)), "entropy": entropy, "fragment": (F.instr(text, "#") > 0).cast("int"),
    }
    return urls.withColumns({k: v.cast("double") for k, v in counted.items()} | {k: F.expr(v) for k, v in GROUPS.items()})


def judge_urls(pages: DataFrame, rules: list[Rule], sample: int = 20_000, trees: int = 10, depth: int = 3, prior: float = 5.0,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, verdict, block_score.

    The longest rule that fits gives the verdict. For other URLs the trees do: block if ``block_score`` is 0.5 or
    more. They are trained on at most about ``sample`` different URLs that rules decide, drawn by hash; the shares of
    blocked URLs per group count all of them, smoothed by ``prior`` URLs of the average kind. If the rules decide no URL, or all
    alike, there is nothing to learn and other URLs get the one verdict seen, or allow. Null urls have an empty host
    and path and are judged like others.
    """
    host, path = host_and_path("url")
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).withColumns({"host": host, "path": path})
    judged = urls.withColumns({"rule": matching_rule(rules, "name"), "ruled": matching_rule(rules, "verdict")})
    labelled = lexical_features(judged.where("ruled IS NOT NULL").dropDuplicates(["url"])).withColumn(
        "label", (F.col("ruled") == "block").cast("double"))
    labelled = durable(labelled)
    n, mean = labelled.agg(F.count("*"), F.avg("label")).first()
    columns = [F.col("id").alias(id_column), "host", "path", "rule"]
    if not n or mean in (0.0, 1.0):
        score = F.lit(float(mean or 0.0))
        return judged.select(*columns, F.coalesce("ruled", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"))

    shares = {name: labelled.groupBy(F.col(name).alias(f"_{name}")).agg(F.sum("label").alias(f"{name}_bad"), F.count("*").alias(f"{name}_all"))
              for name in GROUPS}

    def with_shares(rows: DataFrame, own: Column) -> DataFrame:
        """Adds the share of blocked URLs among the others of each group; ``own`` is a row's own label, or null."""
        for name, share in shares.items():
            rows = rows.join(share, F.col(name) == F.col(f"_{name}"), "left").withColumn(
                f"{name}_share", (F.coalesce(f"{name}_bad", F.lit(0.0)) - F.coalesce(own, F.lit(0.0)) + prior * mean)
                / (F.coalesce(f"{name}_all", F.lit(0)) - own.isNotNull().cast("int") + prior)).drop(f"_{name}", f"{name}_bad", f"{name}_all")
        return VectorAssembler(inputCols=[*NUMBERS, *(f"{g}_share" for g in GROUPS)], outputCol="features").transform(rows)

    limit = int(min(1.0, sample / n) * 1_000_000)
    drawn = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) <= limit)
    training = durable(with_shares(drawn, F.col("label")).select("features", "label").coalesce(4))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=7, cacheNodeIds=False).fit(training)
    scored = model.transform(with_shares(lexical_features(judged), F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("double"))))
    score = vector_to_array("probability")[1]
    return scored.select(*columns, F.coalesce("ruled", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"))
