"""Near-duplicate texts: consistent weighted sampling over TF-IDF shingles, banded and verified.

A text is a weighted set of five-word shingles.  Improved consistent weighted sampling
gives each text a signature whose entries agree between two texts with a probability
near their weighted Jaccard similarity.  Shingles are first dealt into one bin per
signature entry, so each is sampled once, not once per entry; an empty bin borrows
from another one in a fixed order.  Texts that agree in a whole band of entries are
compared exactly, and those with a weighted Jaccard similarity of 0.8 or more are tied.

Document frequencies are counted over all texts, in a hashed table of fixed size.  The
inverse frequency is damped: a rare shingle weighs at most a tenth more than one found
everywhere.  Full strength would make a large group of near copies dissimilar, since
its own shingles are frequent only because of the copies.

Equal texts are reduced to one first.  Within a band bucket texts are compared with one
leader, not with each other; while this finds links, the groups found so far are
compared again through other leaders.  So no bucket is ever one task's work and no
bucket emits all of its pairs.

Leaders do not show every link: two copies inside a family of texts with one template
share nearly all their buckets with the family.  So an exact similarity join finishes
the buckets that still hold several groups.  It orders shingles from rare to common, and
two texts are similar enough only if they share one near the start of both orders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import components
from .tables import stored
from .textblocks import blocks, mix, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts at the threshold share a band with a probability of 1 - (1 - 0.8**5)**20 = 0.9996.
BANDS, ROWS = 20, 5
_BINS = BANDS * ROWS
#: Buckets of the document-frequency table: 1 MB of weights for each task.
FREQUENCIES = 1 << 18
IDF_STRENGTH = 0.1
#: A shingle of more texts than this is joined in several parts.
HOT_SHINGLE = 1000

_BORROW = np.random.default_rng(11).permuted(np.tile(np.arange(_BINS), (_BINS, 1)), axis=1)


def _shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct shingles of each text; fewer than five words make one shingle."""
    parts = []
    for block in blocks(texts):
        text, start, end = block.words()
        words = block.hashes(start, end)
        n = np.bincount(text, minlength=len(block))
        at, keys = windows(text, words, SHINGLE_WORDS)
        first = np.concatenate([[0], np.cumsum(n)[:-1]])
        short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            there = n[short] > k
            whole[there] = mix(whole[there] + words[first[short[there]] + k] + np.uint64(1))
        text, keys = np.concatenate([text[at], short]), np.concatenate([keys, whole])
        _, one, count = np.unique(mix(keys ^ mix(text.astype(np.uint64))), return_index=True, return_counts=True)
        parts.append((text[one] + block.first, keys[one], count))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Damped inverse document frequency by hashed shingle, counted over every text."""

    def count(batches):
        total = np.zeros(FREQUENCIES, np.int64)
        for batch in batches:
            _, keys, _ = _shingles(batch.column(0))
            total += np.bincount((keys % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "texts"])

    counted = texts.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    n = max(2, texts.count())
    found = np.zeros(FREQUENCIES)
    found[counted["bucket"].to_numpy()] = counted["texts"].to_numpy()
    rarity = np.log((1 + n) / (1 + np.minimum(found, n))) / np.log(1 + n)
    return (1 + IDF_STRENGTH * rarity).astype(np.float32)


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(keys + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(texts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (one row per text) and which texts have words at all."""
    n = len(texts)
    text, keys, count = _shingles(texts)
    weight = np.log(count * weights[(keys % np.uint64(FREQUENCIES)).astype(np.int64)])
    r = -np.log(_uniform(keys, 1) * _uniform(keys, 2))
    step = np.floor(weight / r + (beta := _uniform(keys, 3)))
    rank = np.log(-np.log(_uniform(keys, 4) * _uniform(keys, 5))) - r * (step - beta) - r
    slot = text * _BINS + (mix(keys) % np.uint64(_BINS)).astype(np.int64)
    least = np.full(n * _BINS, np.inf)
    np.minimum.at(least, slot, rank)
    chosen = rank == least[slot]
    signature = np.zeros(n * _BINS, np.uint64)
    signature[slot[chosen]] = mix(keys[chosen] + step[chosen].astype(np.int64).astype(np.uint64)) | np.uint64(1)
    signature = signature.reshape(n, _BINS)
    own = signature.copy()
    for k in range(_BINS):
        empty = signature == 0
        if not empty.any():
            break
        signature = np.where(empty, own[:, _BORROW[:, k]], signature)
    bands = np.zeros((n, BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix(bands + signature.reshape(n, BANDS, ROWS)[:, :, k])
    return mix(bands + np.arange(BANDS, dtype=np.uint64)), own.any(axis=1)


def similarities(left, right, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts in two equally long arrays."""
    n = len(left)

    def weighed(texts):
        text, keys, count = _shingles(texts)
        weight = count * weights[(keys % np.uint64(FREQUENCIES)).astype(np.int64)]
        return text, mix(keys ^ mix(text.astype(np.uint64))), weight.astype(np.float64)

    (ta, ka, wa), (tb, kb, wb) = weighed(left), weighed(right)
    _, i, j = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    shared = np.bincount(ta[i], np.minimum(wa[i], wb[j]), minlength=n)
    total = np.bincount(ta, wa, minlength=n) + np.bincount(tb, wb, minlength=n) - shared
    return np.where(total > 0, shared / np.maximum(total, 1e-12), 0.0)


def _candidates(members: DataFrame, seeds: range) -> DataFrame:
    """Texts to compare: in each bucket, one of every group against the leading one of another group, for each seed."""
    orders = {seed: F.xxhash64("doc", F.lit(seed)) if seed else F.col("doc") for seed in seeds}
    heads = members.groupBy("key", "group").agg(*(F.min(F.struct(o.alias("order"), "doc")).alias(f"head{s}") for s, o in orders.items()))
    leads = heads.groupBy("key").agg(*(F.min(F.struct(F.col(f"head{s}").alias("head"), "group")).alias(f"lead{s}") for s in seeds))
    pair = []
    for s in seeds:
        lead = F.struct(F.col(f"lead{s}.head.doc").alias("doc"), F.col(f"lead{s}.group").alias("group"))
        head = F.struct(F.col(f"head{s}.doc").alias("doc"), "group")
        pair.append(F.struct(F.least(lead, head).alias("a"), F.greatest(lead, head).alias("b")))
    found = heads.join(leads, "key").select(F.explode(F.array(*pair)).alias("pair")).where("pair.a.group != pair.b.group")
    columns = {"a": "a.doc", "b": "b.doc", "group_a": "a.group", "group_b": "b.group"}
    return found.select(*(F.col(f"pair.{c}").alias(name) for name, c in columns.items())).dropDuplicates(["a", "b"])


def _open(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one group."""
    mixed = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return members.join(mixed.select("key"), "key", "left_semi")


def _postings(texts: DataFrame, weights) -> DataFrame:
    """(doc, group, total, key, weight): the weighed shingles of (doc, group, text) beside their text's total weight."""
    kind = texts.schema["doc"].dataType.simpleString()

    def weigh(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                part = batch.slice(k, 64)
                text, keys, count = _shingles(part.column("text"))
                weight = (count * weights.value[(keys % np.uint64(FREQUENCIES)).astype(np.int64)]).astype(np.float64)
                total, at = np.bincount(text, weight, minlength=part.num_rows), pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(at), part.column("group").take(at), pa.array(total[text]), pa.array(keys.view(np.int64)), pa.array(weight)],
                    ["doc", "group", "total", "key", "weight"],
                )

    return texts.select("doc", "group", "text").mapInArrow(weigh, f"doc {kind}, group {kind}, total double, key long, weight double")


def _similar_sets(postings: DataFrame, similarity: float) -> DataFrame:
    """Every pair of texts of different groups that can reach ``similarity``, in the columns of ``_candidates``.

    Shingles of a single group come first in the order, then shared ones from rare to
    common.  ``rest`` is what a text weighs from a shingle on, so it bounds the overlap of
    two texts whose first common shingle this is.
    """
    shared = postings.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("texts")).where("low != high")
    from_common = Window.partitionBy("doc").orderBy(F.desc("texts"), F.desc("key"))
    # The overlap is at least this share of both totals; rounding must not lose a pair.
    least = similarity / (1 + similarity) * (1 - 1e-9)
    starts = stored(
        postings.join(shared.select("key", "texts"), "key")
        .withColumn("rest", F.sum("weight").over(from_common))
        .where(F.col("rest") >= least * (1 + similarity) * F.col("total"))
        .select("key", (F.col("texts") / HOT_SHINGLE).cast("int").alias("parts"), F.struct("total", "doc", "group", "rest").alias("one")),
        "first-shingles",
    )
    longer = starts.select("key", F.pmod(F.xxhash64("one.doc"), F.col("parts") + 1).cast("int").alias("part"), F.col("one").alias("long"))
    shorter = starts.where(F.col("one.rest") >= 2 * least * F.col("one.total")).select("key", F.explode(F.sequence(F.lit(0), "parts")).alias("part"), F.col("one").alias("short"))
    found = longer.join(shorter, ["key", "part"]).where(
        (F.col("short.group") != F.col("long.group"))
        & (F.col("short.total") <= F.col("long.total"))
        & (F.least("short.rest", "long.rest") >= least * (F.col("short.total") + F.col("long.total")))
    )
    ends = [F.struct(f"{side}.doc", f"{side}.group") for side in ("short", "long")]
    pairs = found.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    return pairs.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"), F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b")).dropDuplicates(["a", "b"])


def near_copies(documents: DataFrame, id_column: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of every row: texts tied by near copies share the least id among them.

    Texts without a word (null, empty, white space) resemble nothing and stay alone.
    Ids should be unique; rows that share one are one document.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("doc"), "text")
    kind = texts.schema["doc"].dataType.simpleString()
    weights = spark.sparkContext.broadcast(shingle_weights(texts))

    def sign(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                bands, filled = signatures(part.column("text"), weights.value)
                rows = [b.tolist() if f else None for b, f in zip(bands.view(np.int64), filled)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("print"), pa.array(rows, pa.list_(pa.int64()))], ["doc", "print", "bands"]
                )

    signed = texts.withColumn("print", F.md5(F.coalesce("text", F.lit("")).cast("binary"))).mapInArrow(
        sign, f"doc {kind}, print string, bands array<long>"
    )
    signed = stored(signed, "signatures")
    one = stored(
        signed.where("bands is not null").groupBy("print").agg(F.min("doc").alias("doc"), F.first("bands").alias("bands")), "distinct-texts"
    )
    members = one.select(F.explode("bands").alias("key"), "doc", F.col("doc").alias("group"))
    members = stored(_open(members), "bucket-members")
    compared = stored(texts.join(members.select("doc").distinct(), "doc"), "candidate-texts")

    def verify(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                near = similarities(part.column("left"), part.column("right"), weights.value) >= similarity
                kept = part.select(["a", "b", "group_a", "group_b"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(near)], [*kept.schema.names, "near"])

    classes, tried, seeds, rest = None, None, range(1), False
    while True:
        if rest:
            left = compared.join(members.select("doc", "group").distinct(), "doc")
            pairs = _similar_sets(stored(_postings(left, weights), "shingles"), similarity)
        else:
            pairs = _candidates(members, seeds)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = pairs.join(compared.select(F.col("doc").alias("b"), F.col("text").alias("right")), "b").join(
            compared.select(F.col("doc").alias("a"), F.col("text").alias("left")), "a"
        )
        checked = stored(pairs.mapInArrow(verify, f"a {kind}, b {kind}, group_a {kind}, group_b {kind}, near boolean"), "compared-pairs")
        # No pair of texts is compared twice: most open buckets hold two texts that merely share a passage.
        tried = checked.select("a", "b") if tried is None else tried.union(checked.select("a", "b"))
        links = checked.where("near").select("group_a", "group_b")
        if links.isEmpty():
            if rest:
                break
            rest = True
            continue
        moved = stored(components(links).where("node != component"), "moved")
        if classes is not None:
            earlier = classes.join(moved.select(F.col("node").alias("component"), F.col("component").alias("next")), "component", "left")
            moved_all = earlier.select("node", F.coalesce("next", "component").alias("component")).union(moved)
        else:
            moved_all = moved
        classes = stored(moved_all, "classes")
        if rest:
            break
        renamed = members.join(moved.withColumnRenamed("node", "group"), "group", "left")
        members = stored(_open(renamed.select("key", "doc", F.coalesce("component", "group").alias("group"))), "bucket-members")
        # Later rounds see few buckets and try several leaders at once.
        seeds = range(seeds.stop, seeds.stop + 4)
    heads = one.select("print", "doc")
    if classes is not None:
        heads = heads.join(classes.withColumnRenamed("node", "doc"), "doc", "left").select("print", F.coalesce("component", "doc").alias("doc"))
    alone = signed.where("bands is null").select(F.col("doc").alias("doc_id"), F.col("doc").alias("class_id"))
    return signed.where("bands is not null").join(heads.withColumnRenamed("doc", "class_id"), "print").select(F.col("doc").alias("doc_id"), "class_id").union(alone)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its least doc_id."""
    return near_copies(read_table(spark, folder, "documents"))
