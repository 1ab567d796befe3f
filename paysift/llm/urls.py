"""URL filter: rules first, then character language models of accepted and rejected URLs.

URLs that rules decide train two Markov models of characters, whose probabilities mix contexts of
zero to three characters. A URL without a rule is judged by the mean of its characters' log
probability ratio against a threshold that separates held-out rule-decided URLs best. All of it is
DataFrame functions. Texts are reduced to an alphabet of 33 signs, so the table of all runs of four
signs, which is broadcast, has a fixed bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.common import stored

#: Action, host and path; a rule holds for its host, all subdomains and all paths that start alike.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
ORDER = 4
SIGNS = 33
#: How much a shorter context's probability weighs against the counts of a longer one.
BACK_OFF = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for null and where there is no `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its action; null where none fits."""
    ordered = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]

    def first(values: list[str]) -> Column:
        return F.coalesce(*(F.when(fit, F.lit(value)) for fit, value in zip(fits, values, strict=True)), F.lit(None).cast("string"))

    return first([h + p for _, h, p in ordered]), first([action for action, _, _ in ordered])


def signs(host: Column, path: Column) -> Column:
    """A URL in the models' alphabet: small letters, 0 for digits, `. / - _`, and `~` for all else."""
    text = F.regexp_replace(F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0"), "[^a-z0./_-]", "~")
    return F.concat(F.lit("^" * (ORDER - 1)), text, F.lit("$"))


def runs(texts: DataFrame) -> DataFrame:
    """One row for each sign of each text, with the signs before it: column `run`."""
    return texts.withColumn("run", F.explode(F.transform(F.sequence(F.lit(1), F.length("signs") - (ORDER - 1)), lambda i: F.substring(F.col("signs"), i, F.lit(ORDER)))))


def log_ratios(counted: DataFrame) -> DataFrame:
    """For each run the log ratio of its last sign's probability after the others, accepted to rejected.

    `counted` has run, allow and block: how often rule-decided URLs of each kind hold it.
    """
    totals = counted.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    chance = {kind: F.lit(1 / SIGNS) for kind in ("allow", "block")}
    table = counted
    for size in range(1, ORDER + 1):
        end, context = f"end{size}", f"context{size}"
        table = table.withColumn(end, F.substring("run", ORDER - size + 1, size)).withColumn(context, F.substring("run", ORDER - size + 1, size - 1))
        for key in (end, context):
            if size == 1 and key == context:
                continue
            sums = counted.groupBy(F.substring("run", ORDER - size + 1, size if key == end else size - 1).alias(key)).agg(*(F.sum(kind).alias(f"{key}_{kind}") for kind in chance))
            table = table.join(F.broadcast(sums), key)
        for kind in chance:
            before = F.col(f"{context}_{kind}") if size > 1 else F.lit(totals[kind] or 0)
            chance[kind] = (F.col(f"{end}_{kind}") + BACK_OFF * chance[kind]) / (before + BACK_OFF)
    return table.select("run", (F.log(chance["allow"]) - F.log(chance["block"])).alias("ratio"))


def threshold(judged: DataFrame) -> float:
    """The score that parts allowed from blocked URLs best, both kinds weighing alike; columns verdict, score, n.

    Scores are counted in steps of 0.01, of which there are few. With one kind only, nothing is on the other side.
    """
    steps = judged.groupBy(F.round("score", 2).alias("score")).agg(*(F.sum(F.when(F.col("verdict") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in ("allow", "block"))).orderBy("score").collect()
    allow, block = sum(row["allow"] for row in steps), sum(row["block"] for row in steps)
    if not allow or not block:
        return -math.inf if allow or not block else math.inf
    best, found, below_allow, below_block = -1.0, 0.0, 0, 0
    for row, after in zip(steps, [*steps[1:], steps[-1]], strict=True):
        below_allow, below_block = below_allow + row["allow"], below_block + row["block"]
        right = (allow - below_allow) / allow + below_block / block
        if right > best:
            best, found = right, (row["score"] + after["score"]) / 2
    return found


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Each page's host, path, rule, verdict (allow or block) and score (null where a rule decides).

    Returns page_id and these. Null URLs and those without `://` have empty host and path and are judged as
    such. Repeated rows stay. Without any rule-decided URL, all are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, action = rule_for(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), action.alias("action"), signs(F.col("host"), F.col("path")).alias("signs"))

    texts = stored(parts.groupBy("signs", "action").agg(F.count("*").alias("n")))
    held_out = F.crc32("signs") % 5 == 0
    kinds = [F.sum(F.when((F.col("action") == kind) & ~held_out, F.col("n")).otherwise(0)).alias(kind) for kind in ("allow", "block")]
    ratios = stored(log_ratios(stored(runs(texts).groupBy("run").agg(*kinds))))
    scores = runs(texts.select("signs").distinct()).join(F.broadcast(ratios), "run").groupBy("signs").agg(F.avg("ratio").alias("score"))
    scores = stored(scores)
    decided = texts.where("action is not null")
    apart = decided.where(held_out)
    both = apart.select("action").distinct().count() == 2  # else there are too few URLs to hold some out
    least = threshold((apart if both else decided).join(scores, "signs").withColumnRenamed("action", "verdict"))
    verdict = F.coalesce("action", F.when(F.col("score") >= F.lit(least), "allow").otherwise("block"))
    return parts.join(scores, "signs", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("rule").isNull(), F.col("score")).alias("score"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"))
