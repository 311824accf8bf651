"""URL filters: host and path rules, and a model for the URLs that no rule covers.

The model is a logistic regression on hashed character n-grams, those of the host and those of
the path apart, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgraph.llm.text import LOWER, UPPER, share_of_hash

BUCKETS = 1 << 16
WIDTHS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules (such as 'example.net/en/') that fits, else NULL.

    A rule's host fits itself and its subdomains, its path all paths that start with it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct character n-grams of host and path, ends marked."""
    found = {zlib.crc32(f"{part}{text[i:i + width]}".encode("utf-8", "surrogatepass")) % BUCKETS
             for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for width in WIDTHS for i in range(max(1, len(text) - width + 1))}
    return np.fromiter(sorted(found), np.int64, len(found))


def train(labelled: DataFrame, sample: int = 5000, epochs: int = 10, rate: float = 0.5) -> np.ndarray:
    """Weights (the last is the bias) from `labelled` (host, path, blocked).

    About `sample` distinct rows are used at most, drawn by a hash of the URL. Rows without a
    label are left out. With no rows the weights are 0, which allows everything.
    """
    rows = labelled.where("blocked IS NOT NULL").distinct()
    n = rows.count()
    rows = rows.where(share_of_hash("host", "path") < sample / max(n, 1)).toArrow().to_pandas().sort_values(["host", "path", "blocked"])
    found = [(features(h, p), float(b)) for h, p, b in rows[["host", "path", "blocked"]].itertuples(index=False)]
    weights, rng = np.zeros(BUCKETS + 1), np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(found)):
            at, blocked = found[i]
            error = blocked - 1 / (1 + np.exp(-(weights[at].mean() * 8 + weights[-1])))
            weights[at] += rate * error
            weights[-1] += 0.1 * rate * error
    return weights


def judge(urls: DataFrame, rules: Mapping[str, str], sample: int = 5000) -> DataFrame:
    """`urls` (with a column url) plus host, path, rule, verdict and score.

    `rules` maps a rule to 'block' or 'allow'. URLs that a rule covers get its verdict; they are
    also the labelled table from which the model is trained that judges the others. score is the
    model's probability that a URL is to be blocked. NULL and text without :// has an empty host
    and path, and is judged by the model. Repeated rows stay.
    """
    verdicts = F.create_map(*(F.lit(v) for pair in rules.items() for v in pair))
    parsed = (urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)))
    weights = train(parsed.where("rule IS NOT NULL").select(
        "host", "path", (verdicts[F.col("rule")] == "block").alias("blocked")), sample)

    @F.pandas_udf("double")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        score = lambda h, p: 1 / (1 + np.exp(-(weights[features(h, p)].mean() * 8 + weights[-1])))
        return pd.Series([score(h, p) for h, p in zip(hosts, paths, strict=True)], dtype=float)

    return parsed.withColumn("score", blocked("host", "path")).withColumn(
        "verdict", F.coalesce(verdicts[F.col("rule")], F.when(F.col("score") > 0.5, "block").otherwise("allow")))
