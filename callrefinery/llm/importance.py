"""Target-distribution importance resampling, with the features of each distinct line counted once.

Documents are drawn in proportion to how much their words look like those of a target
collection: a feature's gain is the logarithm of its probability in the target over that
in the corpus, a document's weight is the sum of its features' gains, and Gumbel noise
keyed by the document's id turns the highest scores into a weighted draw without
replacement.  Features are runs of words, hashed to a fixed number of buckets.

Line breaks cut the texts into segments.  Boilerplate repeats lines across documents, so
each distinct line is cut into features once, and its counts and its weight are multiplied
by its occurrences.  Features that reach over a line break belong to no line and are added
for each document separately.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import ranked
from ..sources.tables import read_table
from .tables import stored

#: Feature buckets, and the longest run of words that is a feature.
BUCKETS = 10_000
LONGEST = 1
#: A line that holds more than one in this many of all lines is joined by broadcast: there are fewer than this many.
HEAVY = 1000

#: Characters between words: all of ASCII but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _BETWEEN), lambda w: w != "")


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(F.encode(feature, "UTF-8")) % buckets).cast("int")


def _run_buckets(words: Column, starts: Column, n: int, buckets: int) -> Column:
    """The bucket of the run of n words from each start (from 1)."""
    return F.transform(starts, lambda i: _bucket(F.array_join(F.slice(words, i, n), " "), buckets))


def _places(first: int, last: Column) -> Column:
    """The whole numbers from first to last; none if last is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def _line_features(line: Column, buckets: int, longest: int) -> Column:
    """One line's number of words, and the buckets of all features inside it, repeats kept."""

    def found(words: Column) -> Column:
        single = F.transform(words, lambda w: _bucket(w, buckets))
        runs = [_run_buckets(words, _places(1, F.size(words) - (n - 1)), n, buckets) for n in range(2, longest + 1)]
        return F.struct(F.size(words).cast("long").alias("words"), F.concat(single, *runs).alias("buckets"))

    return _bound(_words(line), found)


def _crossing_buckets(text: Column, buckets: int, longest: int) -> Column:
    """The buckets of all features that reach over a line break, repeats kept."""
    lines = F.transform(F.split(text, "\n"), _words)
    words = F.flatten(lines)
    # Each word's line, as long as the words themselves.
    numbers = F.flatten(F.transform(lines, lambda line, i: F.transform(line, lambda w: i)))

    def found(both: Column) -> Column:
        words, line, count = both["words"], both["line"], F.size(both["words"])
        # Places, from 1, where a line begins, the first one left out.
        cuts = F.filter(_places(2, count), lambda i: F.get(line, i - 1) != F.get(line, i - 2))

        def starts(n: int) -> Column:
            around = F.transform(cuts, lambda i: F.sequence(F.greatest(i - (n - 1), F.lit(1)), i - 1))
            return F.filter(F.array_distinct(F.flatten(around)), lambda i: i + (n - 1) <= count)

        return F.concat(*[_run_buckets(words, starts(n), n, buckets) for n in range(2, longest + 1)])

    return _bound(F.struct(words.alias("words"), numbers.alias("line")), found)


def _key(line: Column) -> list[Column]:
    """128 bits that stand for a line in joins."""
    return [F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("key2")]


def _distinct_lines(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Each distinct line with a word: its key, occurrences, words, and the buckets of its features."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    cut = lines.select(*_key(F.col("line")), "times", _line_features(F.col("line"), buckets, longest).alias("found"))
    return cut.select("key", "key2", "times", "found.words", "found.buckets").where(F.col("words") > 0)


def _bucket_counts(texts: DataFrame, lines: DataFrame, buckets: int, longest: int) -> DataFrame:
    """How many features of all texts fall in each bucket."""
    features = lines.select(F.explode("buckets").alias("bucket"), "times")
    if longest > 1:
        crossing = texts.select(F.explode(_crossing_buckets(F.col("text"), buckets, longest)).alias("bucket"), F.lit(1).cast("long").alias("times"))
        features = features.unionAll(crossing)
    return features.groupBy("bucket").agg(F.sum("times").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """The gain of each bucket in thousandths, from the (bucket, n) counts of corpus and target.

    Every bucket counts one feature more than it holds, so that none has probability zero.
    """
    total = {name: frame.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for name, frame in (("corpus", corpus), ("target", target))}
    both = corpus.select("bucket", F.col("n").alias("s")).join(target.select("bucket", F.col("n").alias("t")), "bucket", "full")
    every = corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(both, "bucket", "left").na.fill(0)
    wanted = (F.col("t") + 1).cast("double") * F.lit(float(total["corpus"] + buckets))
    held = (F.col("s") + 1).cast("double") * F.lit(float(total["target"] + buckets))
    gains = every.select("bucket", F.floor(1000 * F.log(wanted / held)).cast("long").alias("gain"))
    return [r["gain"] for r in gains.orderBy("bucket").collect()]


def _gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def importance_scores(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document; ``weight`` and ``score`` in thousandths.

    ``documents`` has doc_id and text, ``target`` has text; other columns are ignored.  Null
    texts read as empty; a text without words has weight 0.  Repeated rows are all returned,
    and rows that share an id, null among them, share their noise.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    aims = target.select(F.coalesce("text", F.lit("")).alias("text"))
    lines = stored(_distinct_lines(texts, buckets, longest), "lines")
    gains = bucket_gains(
        stored(_bucket_counts(texts, lines, buckets, longest), "corpus-counts"),
        stored(_bucket_counts(aims, _distinct_lines(aims, buckets, longest), buckets, longest), "target-counts"),
        buckets,
    )
    # One text literal that Spark folds into an array of a gain per bucket.
    table = F.from_json(F.lit(json.dumps(gains)), "array<long>")

    def weight(found: Column) -> Column:
        return F.aggregate(found, F.lit(0).cast("long"), lambda total, b: total + F.get(table, b))

    values = ("words", "features", "weight")
    weighed = lines.select("key", "key2", "times", F.struct(
        "words", F.size("buckets").cast("long").alias("features"), weight(F.col("buckets")).alias("weight")).alias("line_values"))
    total = lines.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    is_heavy = F.col("times") * HEAVY > total
    heavy = F.broadcast(weighed.where(is_heavy).select(F.col("key").alias("h1"), F.col("key2").alias("h2"), F.col("line_values").alias("heavy")))
    rest = weighed.where(~is_heavy).select(F.col("key").alias("r1"), F.col("key2").alias("r2"), F.col("line_values").alias("light"))

    # A text is known by its id and two hashes, so equal rows meet again and are counted.
    cut = texts.select("doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"),
                       F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    parts = cut.select("doc_id", "t1", "t2", (F.col("line_no") == 0).cast("long").alias("copies"), *_key(F.col("line")))
    known = parts.join(heavy, (F.col("key") == F.col("h1")) & (F.col("key2") == F.col("h2")), "left")
    # A heavy line has its values by now.  Its rows need no partner, so they are dealt by document.
    light = F.col("heavy").isNull()
    dealt = known.withColumn("key2", F.when(light, F.col("key2"))).withColumn("key", F.when(light, F.col("key")).otherwise(F.xxhash64("t1", "doc_id")))
    found = dealt.join(rest, (F.col("key") == F.col("r1")) & (F.col("key2") == F.col("r2")), "left").select(
        "doc_id", "t1", "t2", "copies", *[F.coalesce(f"heavy.{v}", f"light.{v}", F.lit(0)).alias(v) for v in values])
    if longest > 1:
        crossing = _bound(_crossing_buckets(F.col("text"), buckets, longest), lambda b: F.struct(F.size(b).cast("long").alias("features"), weight(b).alias("weight")))
        none = F.lit(0).cast("long")
        found = found.unionByName(
            texts.select("doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"), crossing.alias("found")).select(
                "doc_id", "t1", "t2", none.alias("copies"), none.alias("words"), "found.features", "found.weight"))
    summed = found.groupBy("doc_id", "t1", "t2").agg(F.sum("copies").alias("copies"), *[F.sum(v).alias(v) for v in values])
    one = [F.expr(f"{v} div copies").alias(name) for v, name in zip(values, ("n_words", "n_features", "weight"))]
    each = summed.select("doc_id", *one, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return each.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + _gumbel(F.col("doc_id"), seed)).alias("score"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             buckets: int = BUCKETS, longest: int = LONGEST, seed: int = 2024) -> DataFrame:
    """``importance_scores`` with ``rank``: the place, from 1, of each drawn document, and null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred (rounded
    down) are drawn, those with the highest scores; equal scores go to the smaller doc_id.
    """
    scores = stored(importance_scores(documents, target, buckets, longest, seed), "scores")
    fit = F.col("n_words") >= least_words
    drawn = scores.where(fit).count() * percent // 100
    ordered = ranked(scores.where(fit), F.desc("score"), "doc_id")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ordered.withColumn("rank", rank).unionByName(scores.where(~fit).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark texts."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
