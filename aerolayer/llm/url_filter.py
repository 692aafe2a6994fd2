"""Allow or block web addresses by rules, and by learned path templates elsewhere.

Addresses that a rule decides serve as labels.  Per host, path segments form a
tree; segments that vary, and branches that cannot be told apart, become
wildcards.  The labels below each template decide the addresses that no rule
fits, smoothed by those of the same template on all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.storage import written

#: Verdict for a host with its subdomains and a path's beginning; the longest rule that fits wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Path segments told apart; deeper ones belong to the last.
DEPTH = 3
#: A segment is a branch of its own with this share of its parent's addresses, and so many.
LEAST_SHARE, LEAST_ADDRESSES = 0.01, 10
#: Branches with so many labels each merge if their blocked shares differ by fewer standard errors.
COMPARED_LABELS, LEAST_DIFFERENCE = 10, 2.0
#: Labels that the purity of the wider template counts for, and the purity from which one is blocked.
PRIOR_LABELS, BLOCKED_FROM = 10.0, 0.5


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host``, with A to Z in lower case, and ``path``; both are empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def _rule(rules: tuple, value: int) -> Column:
    """Text (0) or verdict (1) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit((host + path, verdict)[value])).otherwise(found)
    return found


def _literal_branches(rows: DataFrame) -> DataFrame:
    """The segments below each template that stay as they are, one row each."""
    branch, parent = ["host", "template", "segment"], ["host", "template"]
    sums = lambda: [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    branches = rows.where("segment IS NOT NULL").groupBy(*branch).agg(*sums())
    all_ = branches.groupBy(*parent).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "blocked")])
    others = F.col("all_labelled") - F.col("labelled")
    share = F.try_divide("blocked", "labelled")
    other_share = F.try_divide(F.col("all_blocked") - F.col("blocked"), others)
    pooled = F.try_divide("all_blocked", "all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), others)))
    alike = (F.least("labelled", others) >= COMPARED_LABELS) & (F.abs(share - other_share) <= LEAST_DIFFERENCE * error)
    often = F.col("n") >= F.greatest(F.lit(LEAST_ADDRESSES), F.col("all_n") * LEAST_SHARE)
    return branches.join(all_, parent).where(often & ~F.coalesce(alike, F.lit(False))).select(*branch, F.lit(True).alias("literal"))


def with_templates(rows: DataFrame) -> DataFrame:
    """Adds ``template`` to rows of ``host``, ``path``, ``n``, ``labelled`` and ``blocked``."""
    segments = F.split(F.ltrim("path", F.lit("/")), "/", DEPTH)
    rows = rows.withColumns({"segments": segments, "template": F.lit("")})
    for depth in range(DEPTH):
        rows = rows.withColumn("segment", F.get("segments", F.lit(depth)))
        literal = written(_literal_branches(rows), "path-branches")
        own = F.when(F.col("literal"), F.col("segment")).when(F.col("segment").isNotNull(), F.lit("*"))
        rows = rows.join(literal, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat_ws("/", "template", own)
        ).drop("literal", "segment")
    return rows.drop("segments")


def judge_addresses(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages``.

    A null address, or one without ``://``, has an empty host and path, and is
    judged like any other address without labels.  Where no rule fits any row,
    all are allowed.  Repeated rows stay, and other columns are ignored.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumns({"rule": _rule(rules, 0), "by_rule": _rule(rules, 1)})
    counted = judged.select(
        "page_id", "host", "path", "rule", "by_rule",
        F.lit(1).alias("n"),
        F.col("by_rule").isNotNull().cast("int").alias("labelled"),
        F.coalesce((F.col("by_rule") == "block").cast("int"), F.lit(0)).alias("blocked"),
    )
    rows = written(with_templates(counted), "path-templates")
    own = rows.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    anywhere = own.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    labelled, blocked = own.agg(F.sum("labelled"), F.sum("blocked")).first()
    smooth = lambda bad, n, prior: (F.col(bad) + PRIOR_LABELS * prior) / (F.col(n) + PRIOR_LABELS)
    wide = smooth("all_blocked", "all_labelled", F.lit((blocked or 0) / max(1, labelled or 0)))
    purity = own.join(anywhere, "template").select("host", "template", smooth("blocked", "labelled", wide).alias("purity"))
    learned = F.when(F.col("purity") >= BLOCKED_FROM, "block").otherwise("allow")
    return rows.join(written(purity, "template-purity"), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"), "template", "purity"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"))
