"""Allows or blocks URLs: by rules where one fits, else by what their characters resemble.

URLs that rules decide train two character models, one of allowed and one of blocked
URLs. A model predicts each character from the longest context it has seen (up to five
characters), shorter contexts smoothing longer ones. A URL without a rule gets
the verdict of the model that finds it likelier: the mean log-likelihood difference per
character, against a threshold calibrated on decided URLs that no model has seen.

All counts are kept. Those of contexts of three to five characters are partitioned by the
last three, so the models grow with the data and are never gathered in one place. The
alphabet bounds the counts of shorter contexts, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import exchange
from pitwall.llm.columns import set_apart
from pitwall.llm.text import mix, slices

#: (verdict, rule); a rule is a host and the start of a path. It fits subdomains, too; the longest wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CONTEXT, _SHORTEST = 5, 3
_SMOOTHING = 4.0
_BYTE = 1 / 96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower-cased) and path of a URL; both empty where it is null or has no ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "(?s)^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)


def _decided(host: Column, path: Column, rules, value: int) -> Column:
    """The verdict (value 0) or the text (value 1) of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x[1])):  # later ones take precedence
        name, _, start = rule[1].partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + name)) & F.startswith(path, F.lit("/" + start))
        out = F.when(fits, F.lit(rule[value])).otherwise(out)
    return out


def _grams(texts) -> tuple[np.ndarray, np.ndarray]:
    """Every character with its context, as the upper six bytes' integer, and how many each URL has."""
    size = int(texts.offsets[-1])
    padded = np.concatenate([np.zeros(_CONTEXT, np.uint8), texts.data])
    gram = np.zeros(size, np.uint64)
    place = np.arange(size) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    for k in range(_CONTEXT + 1):  # bytes before the URL are zero
        gram = gram << np.uint64(8) | np.where(place >= _CONTEXT - k, padded[k : k + size], 0).astype(np.uint64)
    return gram, np.diff(texts.offsets)


def log_ratios(seen: np.ndarray, allowed: np.ndarray, blocked: np.ndarray, asked: np.ndarray, short: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """log P(character | context, allowed) - log P(character | context, blocked) for each asked gram.

    `allowed` and `blocked` count each gram in `seen`. All grams with the same last
    three context characters must be here. `short` has the same three columns for all
    grams of two context characters; without it, shorter contexts tell nothing.
    """
    chance = np.full((2, len(asked)), _BYTE)
    if short:
        _refine(chance, *short, asked, range(_SHORTEST))
    _refine(chance, seen, allowed, blocked, asked, range(_SHORTEST, _CONTEXT + 1))
    return np.log(chance[0] / chance[1])


def _refine(chance: np.ndarray, seen: np.ndarray, allowed: np.ndarray, blocked: np.ndarray, asked: np.ndarray, contexts: range) -> None:
    """Updates the chances of the asked grams in both models by contexts of the given lengths, shortest first."""
    for context in contexts:
        cut = np.uint64((1 << 8 * (context + 1)) - 1)
        whole, which = np.unique(seen & cut, return_inverse=True)
        before, which_before = np.unique((seen & cut) >> np.uint64(8), return_inverse=True)
        for one, counts in enumerate((allowed, blocked)):
            def found(keys, group, wanted):
                if not len(keys):
                    return np.zeros(len(wanted))
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                return np.where(keys[place] == wanted, np.bincount(group, counts, len(keys))[place], 0)
            after = found(whole, which, asked & cut)
            total = found(before, which_before, (asked & cut) >> np.uint64(8))
            chance[one] = (after + _SMOOTHING * chance[one]) / (total + _SMOOTHING)


def _short_counts(urls: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every gram of two context characters in URLs that train, with its counts in allowed and blocked ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trains = batch.column("trains").to_numpy()
            for texts in slices(batch.column("url")):
                gram, sizes = _grams(texts)
                kind = np.repeat(trains[texts.first : texts.first + len(texts)], sizes)
                keys, which = np.unique(gram & np.uint64((1 << 8 * _SHORTEST) - 1), return_inverse=True)
                allowed = np.bincount(which, kind, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.astype(np.int64)), pa.array(allowed), pa.array(np.bincount(which, minlength=len(keys)) - allowed)], ["gram", "allowed", "blocked"])

    found = (urls.where("trains is not null").select("url", "trains").mapInArrow(count, "gram long, allowed long, blocked long")
             .groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).toArrow())
    gram, allowed, blocked = (found.column(x).to_numpy() for x in ("gram", "allowed", "blocked"))
    return gram.astype(np.uint64), allowed, blocked


def url_scores(urls: DataFrame) -> DataFrame:
    """Adds `score` to urls (url, trains): the mean log ratio per character.

    `trains` is 1 for URLs of the allowed model, 0 for the blocked one's, null for others.
    """
    parts = exchange.partitions(urls.sparkSession)
    suffix = np.uint64((1 << 32) - (1 << 8))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trains = batch.column("trains").fill_null(-1).to_numpy()
            bucket = batch.column("part").to_numpy()
            for texts in slices(batch.column("url")):
                gram, sizes = _grams(texts)
                own = slice(texts.first, texts.first + len(texts))
                kind, to = np.repeat(trains[own], sizes), np.repeat(bucket[own], sizes)
                keys, which = np.unique(gram, return_inverse=True)
                counts = {name: np.bincount(which, kind == value, len(keys)).astype(np.int64) for name, value in (("allowed", 1), ("blocked", 0))}
                pairs = np.unique(which * parts + to)
                asked, bucket_of = keys[pairs // parts], pairs % parts
                one = exchange.dealt(exchange.part_of(mix(keys & suffix), parts), {"gram": keys} | counts)
                two = exchange.dealt(exchange.part_of(mix(asked & suffix), parts), {"asked": asked, "bucket": bucket_of})
                names = ["part", "gram", "allowed", "blocked", "asked", "bucket"]
                yield pa.RecordBatch.from_arrays([*one.columns, *[pa.nulls(len(one), pa.binary())] * 2], names)
                yield pa.RecordBatch.from_arrays([two[0], *[pa.nulls(len(two), pa.binary())] * 3, *two.columns[1:]], names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = exchange.gathered(batches, {name: np.int64 for name in ("allowed", "blocked", "bucket")} | {"gram": np.uint64, "asked": np.uint64})
        asked, which = np.unique(x["asked"], return_inverse=True)
        ratio = log_ratios(x["gram"], x["allowed"], x["blocked"], asked, short.value)
        yield exchange.dealt(x["bucket"], {"gram": x["asked"], "ratio": ratio[which]})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        x = exchange.gathered(held, {"gram": np.uint64, "ratio": np.float64})
        order = np.argsort(x["gram"])
        gram, ratio = x["gram"][order], x["ratio"][order]
        for batch in held:
            batch = batch.filter(batch.column("row").is_valid())
            for texts in slices(batch.column("url")):
                own, sizes = _grams(texts)
                sums = np.concatenate([[0], np.cumsum(ratio[np.searchsorted(gram, own)] if len(own) else [])])[texts.offsets]
                rows = batch.column("row").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(sums) / np.maximum(1, sizes))], ["row", "score"])

    row = F.struct(*urls.columns)
    dealt = urls.select(F.pmod(F.xxhash64("url", F.monotonically_increasing_id()), F.lit(parts)).alias("part"), "url", "trains", row.alias("row")).checkpoint()
    kind = dealt.schema["row"].dataType.simpleString()
    short = urls.sparkSession.sparkContext.broadcast(_short_counts(dealt))
    counted = exchange.exchanged(dealt.select("part", "url", "trains").mapInArrow(count, exchange.schema("gram", "allowed", "blocked", "asked", "bucket")))
    ratios = counted.mapInArrow(answer, exchange.schema("gram", "ratio"))
    both = dealt.drop("trains").unionByName(ratios, allowMissingColumns=True)
    return exchange.exchanged(both).mapInArrow(score, f"row {kind}, score double").select("row.*", "score")


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Adds host, path, rule, score and verdict (allow or block) to pages with a `url`.

    All rows and columns stay; input columns of these names become `input_host` and so on. `rule` is null where no rule fits; `score` is positive
    for URLs that resemble allowed ones. A null or empty URL scores 0. Without decided
    URLs to learn from, everything else is allowed.
    """
    pages = set_apart(pages, "host", "path", "rule", "score", "verdict")
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url", F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    verdict, rule = (_decided(F.col("host"), F.col("path"), rules, i) for i in (0, 1))
    held_out = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    urls = urls.select("*", verdict.alias("decided"), rule.alias("rule"))
    urls = urls.withColumn("trains", F.when(~held_out & F.col("decided").isNotNull(), F.when(F.col("decided") == "allow", 1).otherwise(0)))
    scored = url_scores(urls).checkpoint()
    # Scores of unseen decided URLs in hundredths; the rows stay few whatever the input.
    bins = (scored.where("trains is null and decided is not null")
            .groupBy(F.greatest(F.lit(-500), F.least(F.lit(500), F.round(F.col("score") * 100))).alias("bin"))
            .agg(F.sum((F.col("decided") == "allow").cast("long")).alias("good"), F.sum((F.col("decided") == "block").cast("long")).alias("bad")).orderBy("bin").collect())
    threshold = 0.0 if bins else -np.inf
    if bins and sum(b.good for b in bins) and sum(b.bad for b in bins):
        good, bad = (np.array([b[k] for b in bins]) / sum(b[k] for b in bins) for k in (1, 2))
        lost = np.concatenate([[0], np.cumsum(good)]) + 1 - np.concatenate([[0], np.cumsum(bad)])
        best = np.flatnonzero(lost <= lost.min() + 1e-9)
        edges = np.array([bins[0][0] - 1, *((a[0] + b[0]) / 2 for a, b in zip(bins, bins[1:])), bins[-1][0] + 1]) / 100
        threshold = float(edges[best[len(best) // 2]])
    likelier = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page.*", "host", "path", "rule", "score", F.coalesce("decided", likelier).alias("verdict"))


def url_verdicts(spark, folder: str) -> DataFrame:
    """Host, path, rule and verdict for every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
