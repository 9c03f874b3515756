"""Secret scans: credential candidates in whole texts, with false positives removed by a random forest.

Patterns propose candidates: long runs of key characters that hold a digit, quoted or
bare values assigned to a credential name, and private-key headers.  Most runs are
harmless (ids, checksums, card numbers, long words).  A random forest trained on
labelled findings decides by length, character transitions, dictionary coverage, and
the path and neighbouring words.  Texts are scanned with built-in Spark functions and
the forest runs inside the JVM, so no text passes through Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

REPLACEMENT = "[SECRET]"
#: Characters around a candidate that count as its neighbourhood.
AROUND = 48

_RUN = r"(?<![\w+/=.-])(?=[A-Za-z_+/=.-]{0,200}[0-9])[A-Za-z0-9_+/=.-]{16,}"
_ASSIGNED = r"""(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s{0,3}[:=]{1,2}\s{0,3}["']?([^\s"',;]{8,})"""
#: A private key up to its END line, with any header lines of an encrypted one; without an END, its lines of key characters.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s*+[A-Za-z0-9+/=]{20,}+)*+)"
)
_STAND_INS = r"(?i)(your|change_?me|example|placeholder|dummy|_here|x{6}|\*{4}|<.*>|\$\{)"
_PREFIXES = r"^(AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk_live_|AIza|eyJ|-----BEGIN)"

#: Words that stand beside real credentials, and beside harmless values of the same shape.
_CREDENTIAL_WORDS = r"(?i)(password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|authorization|bearer|private)"
_HARMLESS_WORDS = r"(?i)(commit|revision|sha-?\d|md5|checksum|digest|etag|uuid|guid|example|sample|dummy|placeholder|changeme|version|card|phone)"
_SYLLABLES = r"(?i)(tion|ing|the|and|ent|ion|her|for|tha|ter|ate|ver|con|ich|sch|ein|ung|der|que|est|men|ado|los|eau|ment)"

FEATURES = [
    "size", "digits", "capitals", "distinct", "digit_letter", "case_changes", "hex", "digits_only", "dictionary",
    "known_prefix", "credential_near", "harmless_near", "quoted", "assigned", "harmless_path",
    "settings_path", "code", "stand_in",
]


def _ends(sizes: Column, first: Column) -> Column:
    """Where each of several adjoining pieces ends, if the first starts at ``first``."""
    start = F.struct(first.alias("end"), F.array().cast("array<int>").alias("ends"))

    def add(held: Column, size: Column) -> Column:
        end = held["end"] + size
        return F.struct(end.alias("end"), F.concat(held["ends"], F.array(end)).alias("ends"))

    return F.aggregate(sizes, start, add, lambda held: held["ends"])


def _sizes(text: Column, value: Column) -> Column:
    """Lengths of the pieces of ``text`` that end with ``value``; the last piece counts as if it did."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.transform(F.split(text, quoted, -1), lambda part: F.length(part) + F.length(value))


def _positions(sizes: Column, value: Column) -> Column:
    """Every position (from 1) of ``value`` in the text of these ``_sizes``."""
    # Blocks keep the time for a value with very many places from growing with their square.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / 500).cast("int")), lambda k: F.slice(sizes, k * 500 + 1, F.lit(500)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, size: total + size))
    starts = F.concat(F.array(F.lit(1)), _ends(totals, F.lit(1)))
    ends = F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(totals)), _ends))
    # The last piece is what follows the last place.
    return F.transform(F.slice(ends, F.lit(1), F.size(ends) - 1), lambda end: end - F.length(value))


def candidates(documents: DataFrame) -> DataFrame:
    """One row per document and place of a candidate: id, path, value, position (from 1), before, after."""
    found = F.array_union(
        F.regexp_extract_all("text", F.lit(_RUN), F.lit(0)),
        F.array_union(
            F.regexp_extract_all("text", F.lit(_ASSIGNED), F.lit(1)),
            F.regexp_extract_all("text", F.lit(_PRIVATE_KEY), F.lit(0)),
        ),
    )
    rows = documents.select("id", "path", "text", F.explode(found).alias("value"))
    once = F.length(F.replace("text", F.col("value"))) == F.length("text") - F.length("value")
    rows = rows.withColumn("sizes", F.when(~once, _sizes(F.col("text"), F.col("value"))))
    places = F.when(F.col("sizes").isNull(), F.array(F.expr("locate(value, text)"))).otherwise(_positions(F.col("sizes"), F.col("value")))
    rows = rows.withColumn("position", F.explode(places))
    start = F.greatest(F.col("position") - AROUND, F.lit(1))
    return rows.select(
        "id", "path", "value", "position",
        F.substring("text", start, F.col("position") - start).alias("before"),
        F.substring("text", F.col("position") + F.length("value"), F.lit(AROUND)).alias("after"),
    )


def _share(pattern: str) -> Column:
    value = F.col("value")
    return (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))) / F.length(value)


def finding_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features to findings (path, value, before, after)."""
    value, near = F.col("value"), F.concat_ws(" ", "before", "after")
    flag = lambda column: F.coalesce(column.cast("double"), F.lit(0.0))
    length = F.length(value)
    return findings.withColumns(
        {
            "size": F.least(length, F.lit(200)).cast("double"),
            "digits": _share("[0-9]"),
            "capitals": _share("[A-Z]"),
            "distinct": F.size(F.array_distinct(F.split(F.substring(value, 1, 64), ""))) / F.least(length, F.lit(64)),
            "digit_letter": F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / length,
            "case_changes": F.regexp_count(value, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / length,
            "hex": flag(value.rlike("^[0-9a-fA-F]+$")),
            "digits_only": flag(value.rlike("^[0-9._-]+$")),
            "dictionary": _share(_SYLLABLES),
            "known_prefix": flag(value.rlike(_PREFIXES)),
            "credential_near": flag(F.col("before").rlike(_CREDENTIAL_WORDS)),
            "harmless_near": flag(near.rlike(_HARMLESS_WORDS)),
            "quoted": flag(F.col("before").rlike("[\"'`]$")),
            "assigned": flag(F.col("before").rlike("[:=]\\s*[\"'`]?$")),
            "harmless_path": flag(F.col("path").rlike("(?i)(test|example|sample|lock|docs?/)")),
            "settings_path": flag(F.col("path").rlike(r"(?i)(\.env|config|settings|deploy|credentials)")),
            "code": flag(value.rlike(r"^[A-Za-z_$][A-Za-z_.]*[(\[{]|^[a-z_]+(\.[a-z_]+)+$")),
            "stand_in": flag(value.rlike(_STAND_INS)),
        }
    )


def labelled_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """A made-up set of labelled findings, for use where a team has no reviewed ones of its own.

    Values are derived from checksums of row numbers; none is a real credential.  Each
    shape of value appears in credential contexts (label 1) and in harmless ones (0).
    In half of the rows the words before a value mislead: keys stand without a
    credential word, and stand-ins, code and plain words stand after one.
    """
    n = F.col("id")
    hexed = F.sha2(n.cast("string"), 256)
    base = F.regexp_replace(F.base64(F.unhex(hexed)), "[=\r\n]", "")
    digits = F.substring(F.regexp_replace(hexed, "[a-f]", ""), 1, 16)
    uuid = F.concat_ws("-", *(F.substring(hexed, a, b) for a, b in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    words = F.concat_ws("_", F.lit("configuration"), F.substring(hexed, 1, 1), F.lit("section"), F.lit("handler"))

    def pick(column: Column, *choices) -> Column:
        return F.element_at(F.array(*(c if isinstance(c, Column) else F.lit(c) for c in choices)), (column % len(choices) + 1).cast("int"))

    secret = (n % 2).cast("double")
    deal = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    real = pick(deal, F.substring(hexed, 1, 40), F.substring(hexed, 1, 32), hexed, base, F.substring(base, 1, 20), F.concat(F.lit("ghp_"), F.substring(base, 1, 36)), F.concat(F.lit("AKIA"), F.upper(F.substring(hexed, 1, 16))))
    plain = pick(deal, F.substring(hexed, 1, 40), hexed, digits, uuid, words, F.concat(F.lit("user."), F.substring(hexed, 1, 2), F.lit("-mail.example.com")), base, digits)
    other = F.floor(deal / 64)
    third = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20))
    misleading = third % 2 == 1
    third = F.floor(third / 2)
    password = F.concat(F.substring(base, 1, 7), pick(third, "!", "#", "$", "9"), F.substring(base, 9, 4))
    key = pick(
        deal, F.concat(F.lit("ghp_"), F.substring(base, 1, 36)), F.concat(F.lit("AKIA"), F.upper(F.substring(hexed, 1, 16))),
        F.concat(F.lit("sk_live_"), F.substring(base, 1, 24)), F.concat(F.lit("xoxb-"), digits, F.lit("-"), F.substring(base, 1, 20)),
    )
    verb, noun = pick(other, "get", "read", "load", "user", "config"), pick(third, "password", "setting", "session", "handler", "value")
    harmless = pick(
        deal, F.concat(verb, F.lit("_"), noun, F.lit("()")), F.concat(verb, F.lit("."), noun, F.lit(".text")), F.concat(F.lit("your_"), noun, F.lit("_here")),
        F.concat(F.lit("${"), F.upper(noun), F.lit("_VALUE}")), F.concat(F.lit("<your-"), noun, F.lit(">")), F.concat(F.lit("changeme"), F.substring(digits, 1, 4)),
        F.concat(noun, F.lit("s_are_"), verb), pick(third, "required", "optional", "mandatory", "forgotten", "different", "incorrect", "expired.", "undefined"),
    )
    near_secret = pick(other, 'the token = "', "password: ", "api_key='", "Authorization: Bearer ", 'secret_key = "', "export ACCESS_KEY=")
    near_plain = pick(other, "call the number ", "commit ", "sha256: ", "and then of ", 'id = "', "see the page ", "checksum ", "with card ")
    usual_path = pick(other, "src/app.py", "config/settings.yml", "src7", "notes.txt", "tests/data.json")
    return spark.range(rows).select(
        secret.alias("label"),
        F.when(~misleading, usual_path)
        .when(secret == 1, pick(third, "deploy/production.env", "config/settings.yml", "src/app.py", "notes.txt"))
        .otherwise(pick(third, "docs/setup.md", "tests/data.json", "src/app.py", "notes.txt")).alias("path"),
        F.when(misleading, F.when(secret == 1, key).otherwise(harmless)).when(secret == 1, F.when(third % 5 == 0, password).otherwise(real)).otherwise(plain).alias("value"),
        F.when(misleading & (secret == 1), pick(other, 'client = connect("', "please use ", "and then of ", "- ", "sign('", 'id = "'))
        .when(misleading | (secret == 1), near_secret).otherwise(near_plain).alias("before"),
        pick(other, '" and then', "\n", " of the day", "'", ", which").alias("after"),
    )


def train_forest(labelled: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fit on labelled findings (label, path, value, before, after); the bounded table stays small beside the texts."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, labelCol="label", featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"), forest]).fit(
        finding_features(labelled).select("label", *FEATURES)
    )


def find_secrets(documents: DataFrame, forest: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Confirmed secrets of (id, path, text): one row per document row and place, with position and score.

    A value confirmed in one place of a document is a secret in all of them, with the
    highest score.  Null and empty texts have none; a null path is a path without hints.
    """
    judged = forest.transform(finding_features(candidates(documents)))
    score = F.max(vector_to_array("probability")[1]).over(Window.partitionBy("id", "value"))
    return judged.select("id", "path", "value", "position", "before", "after", score.alias("score")).where(F.col("score") >= threshold)


def redact(documents: DataFrame, forest: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` (doc_id, text, ...) with each confirmed secret replaced; other columns are kept.

    Every occurrence of a secret's value in its document is replaced, longest value first.
    A row is known by its id and text together, so a null or repeated doc_id does no harm.
    """
    mark = F.xxhash64("doc_id", "text").alias("text_mark")
    found = find_secrets(documents.select(mark.alias("id"), F.col("source").alias("path"), "text"), forest, threshold)
    values = found.groupBy(F.col("id").alias("text_mark")).agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), asc=False).alias("found_secrets")
    )
    cleaned = F.aggregate("found_secrets", F.col("text"), lambda text, one: F.replace(text, one["value"], F.lit(REPLACEMENT)))
    joined = documents.withColumn("text_mark", mark).join(values, "text_mark", "left").withColumn("text", F.when(F.col("found_secrets").isNull(), F.col("text")).otherwise(cleaned))
    return joined.select(documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents: where it stands, how long it is, its score and a checksum in place of the value."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), F.col("source").alias("path"), "text")
    found = find_secrets(documents, train_forest(labelled_findings(spark)))
    return found.select(F.col("id").alias("doc_id"), "position", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")
