"""Personal data replaced by surrogates of the same type, gender, script and format.

E-mail and network (IPv4 and IPv6) addresses, phone, card and social-security numbers, account numbers
(IBAN) and names after a title are found in whole texts.  Each entity gets a replacement
derived from a secret key, so equal entities, also when written differently, have the
same surrogate in every document, and nobody without the key can recompute it.  Given
names and surnames are entities of their own, so "Mr John Smith", "Mr Smith" and
"Dr Smith" keep a common surname.  A check
over all entities replaces surrogates that two of them share or that equal a real
entity.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

#: Titles that open a name, by gender; after a neutral one the key decides.
MALE = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "госпожа")
NEUTRAL = ("Dr", "Prof")

_TITLES = {written for title in MALE + FEMALE + NEUTRAL for written in (title, title.upper())}
#: An apostrophe belongs to the name before two letters, as in O'Brien, and not in Smith's.
_NAME_WORD = r"\p{Lu}(?:[\p{L}-]|['’](?=\p{L}{2})){1,40}"

#: Patterns by kind of entity, in order of precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ip6": r"(?<![\w:.])(?=[A-Fa-f:]{0,20}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}))(?![\w:])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<![\w.-])\d{4}([ -]?)\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w])|(?<![\w.-])\d{4}[ -]\d{6}[ -]\d{5}(?![\w-])",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]?\d{4}(?![\w])|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w])",
    "name": r"(?<![\p{L}])(?:" + "|".join(sorted(_TITLES, key=len, reverse=True)) + rf")\.? {_NAME_WORD}(?: {_NAME_WORD})?",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace("([ -]?)", "[ -]?")
_DIGITS = ("iban", "card", "ssn", "phone")

_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to".split(),
    "cyrillic": "ба бе бо да де до фа фе га ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то".split(),
    "greek": "βα βε βο δα δε δο φα φε γα κα κε κο λα λε λο μα με μο να νε νο πα πε ρα ρε ρο σα σε σο τα τε το".split(),
}
_ENDINGS = {"latin": ("n", "lia"), "cyrillic": ("н", "лия"), "greek": ("ς", "λια")}


def _kind(value: Column) -> Column:
    cases = [(F.regexp_like(value, F.lit(f"^(?:{p})$")), F.lit(k)) for k, p in PATTERNS.items()]
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), F.lit("phone"))


def _identity(kind: Column, value: Column) -> Column:
    """What spellings of one entity have in common."""
    return F.when(kind.isin(*_DIGITS), F.regexp_replace(F.upper(value), "[^A-Z0-9]", "")).otherwise(F.lower(F.regexp_replace(value, r"\.? +", " ")))


def _hash(*parts) -> Column:
    return F.sha2(F.concat_ws("\x1f", *parts), 256)


def _number(hashed: Column, at: int, below: int) -> Column:
    return (F.conv(F.substring(hashed, at, 4), 16, 10).cast("int") % below).cast("int")


def _word(hashed: Column, script: str, syllables: int) -> Column:
    table = F.array(*(F.lit(s) for s in _SYLLABLES[script]))
    return F.initcap(F.concat(*(F.element_at(table, _number(hashed, 1 + 4 * k, len(_SYLLABLES[script])) + 1) for k in range(syllables))))


def _parts(key: Column, kind: Column, identity: Column) -> Column:
    """(kind, identity) of what gets surrogates of its own: the words of a name without its title, else the entity.

    A single name word is a surname.  Given names are told apart by the title's gender.
    """
    words = F.split(identity, " ")
    title, given = words[0], F.get(words, F.lit(1))
    female = (
        F.when(title.isin(*(t.lower() for t in FEMALE)), True).when(title.isin(*(t.lower() for t in MALE)), False)
        .otherwise(_number(_hash(key, F.lit("given"), given), 40, 2) == 1)
    )
    part = lambda kind, identity: F.struct(kind.alias("kind"), identity.alias("identity"))
    surname = part(F.lit("surname"), F.element_at(words, -1))
    first = part(F.when(female, F.lit("given female")).otherwise(F.lit("given male")), given)
    return F.when(kind != "name", F.array(part(kind, identity))).when(F.size(words) > 2, F.array(first, surname)).otherwise(F.array(surname))


def _name(kind: Column, identity: Column, hashed: Column, attempt: Column) -> Column:
    """A surname, or a given name with an ending of its gender, in the script of the real one."""

    def written(script: str) -> Column:
        ending = F.when(kind == "given female", _ENDINGS[script][1]).when(kind == "given male", _ENDINGS[script][0]).otherwise("")
        # Further attempts have more syllables, so there are always free names.
        word = F.when(attempt > 0, _word(hashed, script, 7)).when(kind == "surname", _word(hashed, script, 5)).otherwise(_word(hashed, script, 3))
        return F.concat(word, ending)

    return (
        F.when(identity.rlike(r"\p{IsCyrillic}"), written("cyrillic")).when(identity.rlike(r"\p{IsGreek}"), written("greek")).otherwise(written("latin"))
    )


def _surrogate(key: Column, kind: Column, identity: Column, attempt: Column) -> Column:
    """The replacement of an entity before it takes on the format of a mention."""
    # Both genders of a given name have one stem.
    hashed = _hash(key, F.regexp_replace(kind, " (fe)?male$", ""), identity, attempt)
    digits = F.translate(hashed, "abcdef", "135790")
    kept = F.when(kind == "iban", 2).when((kind == "phone") & identity.rlike("^[17]"), 1).when(kind == "phone", 2).otherwise(0)
    address = F.concat_ws(".", *((_number(hashed, 1 + 4 * k, 254) + 1).cast("string") for k in range(4)))
    mail = F.concat(F.translate(F.substring(hashed, 1, 14), "0123456789", "ghijkmnpqr"), F.lit("@"), F.lit("mail.example.org"))
    # The block of addresses kept free for examples.
    long_address = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(hashed, 1 + 4 * k, 4) for k in range(6)))
    return (
        F.when(kind == "email", mail).when(kind == "ip", address).when(kind == "ip6", long_address).when(kind.isin("surname", "given female", "given male"), _name(kind, identity, hashed, attempt))
        .otherwise(F.concat(F.substring(identity, F.lit(1), kept), F.substring(digits, F.lit(1), F.length(identity) - kept)))
    )


def _formatted(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate written like the mention: its separators, its title, its capitals."""
    plain = lambda text: F.regexp_replace(text, "[^A-Za-z0-9]", "")

    def written(c: Column, i: Column) -> Column:
        new = F.substring(surrogate, F.length(plain(F.substring(value, F.lit(1), i + 1))), F.lit(1))
        # Letters stay letters, as in the bank's part of an account number.
        return F.when(c.rlike("[A-Za-z]"), F.translate(new, "0123456789", "ABCDEFGHJK")).when(c.rlike("[0-9]"), new).otherwise(c)

    filled = F.array_join(F.transform(F.split(value, ""), written), "")
    name = F.concat(F.regexp_extract(value, r"^[\p{L}]+\.? ", 0), F.when(value == F.upper(value), F.upper(surrogate)).otherwise(surrogate))
    return F.when(kind.isin(*_DIGITS), filled).when(kind == "name", name).otherwise(surrogate)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct entities (kind, identity): no two share one, none is a real entity."""
    secret = F.lit(key)
    real = stored(entities.select("kind", "identity"), "entities")
    attempt = real.withColumn("attempt", F.lit(0))
    while True:
        given = stored(attempt.withColumn("surrogate", _surrogate(secret, F.col("kind"), F.col("identity"), F.col("attempt"))), "surrogates")
        first = given.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity"))["identity"].alias("owner"), F.count("*").alias("n"))
        shared = given.join(first.where("n > 1"), ["kind", "surrogate"]).where("identity != owner").select("kind", "identity")
        known = real.select("kind", F.lower("identity").alias("written"))
        taken = given.withColumn("written", F.lower("surrogate")).join(known, ["kind", "written"], "left_semi").select("kind", "identity")
        clashes = stored(shared.union(taken).distinct().withColumn("clash", F.lit(1)), "clashes")
        if clashes.isEmpty():
            return given.select("kind", "identity", "surrogate")
        attempt = given.join(clashes, ["kind", "identity"], "left").select("kind", "identity", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` (doc_id, text, ...) with every mention replaced, and ``entities``, the number of mentions.

    Null texts stay null and texts without personal data stay as they are.  Repeated rows
    are treated alike.  An existing column ``entities`` is replaced.
    """
    # A row is known by two hashes of its id and text, so null and repeated ids do no harm.
    marks = [F.xxhash64("doc_id", "text").alias("text_mark"), F.xxhash64(F.lit(1), "doc_id", "text").alias("text_mark2")]
    mentions = stored(
        documents.select(*marks, F.posexplode(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))).alias("place", "value"))
        .withColumn("kind", _kind(F.col("value")))
        .withColumn("identity", _identity(F.col("kind"), F.col("value"))),
        "mentions",
    )
    parts = (
        mentions.select("kind", "identity").distinct()
        .select("kind", "identity", F.posexplode(_parts(F.lit(key), F.col("kind"), F.col("identity"))).alias("place", "part"))
        .select(F.struct("kind", "identity").alias("entity"), "place", "part.*")
    )
    surrogates = (
        parts.join(assign_surrogates(parts.select("kind", "identity").distinct(), key), ["kind", "identity"])
        .groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
        .select("entity.*", F.array_join("parts.surrogate", " ").alias("surrogate"))
    )
    spelled = (
        mentions.select("kind", "identity", "value").distinct().join(surrogates, ["kind", "identity"])
        .select("value", _formatted(F.col("kind"), F.col("value"), F.col("surrogate")).alias("written"))
    )
    per_text = (
        mentions.select("text_mark", "text_mark2", "place", "value").distinct().join(spelled, "value")
        .groupBy("text_mark", "text_mark2").agg(F.sort_array(F.collect_list(F.struct("place", "written"))).alias("written_surrogates"))
    )
    between = F.split("text", _ANY, -1)
    new = F.array_join(F.zip_with(between, F.col("written_surrogates.written"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    kept = [c for c in documents.columns if c != "entities"]
    joined = documents.select(*kept, *marks).join(per_text, ["text_mark", "text_mark2"], "left")
    found = F.col("written_surrogates").isNotNull()
    return joined.withColumn("text", F.when(found, new).otherwise(F.col("text"))).select(
        *kept, F.when(found, F.size("written_surrogates")).otherwise(0).alias("entities")
    )


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data; callers with real data pass their own secret key."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), key="public demonstration key")
