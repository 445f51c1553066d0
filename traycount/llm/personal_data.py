r"""Find personal data by its format, and by the words that lead to it.

Addresses, cards and phone numbers are known by their format. These seeds show which
words tend to stand before an identifier. Such a pattern is scored by how many of the
different values after it are identifiers, a value by the patterns it follows, and so on in
turns. Patterns that end with a high score then give away values of no known format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traycount.llm.graph import stored
from traycount.operators.hot_keys import join_hot_keys

#: Formats that are always reported, and what else a match must fulfil. Possessive
#: quantifiers and the looks behind keep the time for long runs of one kind of character in proportion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Access keys of a cloud provider, and long hexadecimal numbers, which are often but not always secret.
KEY, HEXADECIMAL = r"AKIA[0-9A-Z]{16}", r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,64}"

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Values that may be identifiers: any with a digit, and any after a label such as ``name=``.
_INSIDE = r"""[^\s"'=:,;]"""
_VALUE = rf"""{PHONE}|(?:[0-9]{{4}}[\x20-]){{3}}[0-9]{{4}}|(?<!{_INSIDE})(?:(?=[^\s"'=:,;0-9]*+[0-9])|(?<=[=:]\x20?["']?)){_INSIDE}++"""
#: What stands before a value: a label, or else two words.
_LABEL, _WORDS = r"""([\p{L}_]++\x20?[=:])\x20?["']?\z""", r"""(\S+\s+\S+)\s+["'(]?\z"""
_CONTEXT = 60
#: Parts that the values of one pattern are dealt into when they meet its scores.
PARTS = 16

_FOUND = "array<struct<start: int, end: int, value: string, before: string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's format is one."""
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _places(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """For each name in ``patterns``, a column with the matches in text, where they are, and what stands before them."""
    # Matches and the stretches between them take turns, so their lengths give the places.
    found = docs.withColumns({name: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()})

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        entry = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value"), F.substring(x["gap"], -_CONTEXT, _CONTEXT).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(entry)).alias("found"))

    def placed(name: str) -> Column:
        gaps = F.slice(F.split("text", patterns[name], -1), F.lit(1), F.size(name))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
        return F.when(F.size(name) > 0, F.aggregate(F.arrays_zip(F.col(name).alias("match"), gaps.alias("gap")), empty, place)["found"]).otherwise(F.array().cast(_FOUND))

    return found.withColumns({name: placed(name) for name in patterns})


def _valid(kind: str) -> Column:
    """The matches in the column of this name that are what its format stands for."""
    return F.filter(kind, lambda x: _holds(kind, x["value"]))


def _spans(kind: str, places: Column) -> Column:
    return F.transform(places, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _format(value: Column) -> tuple[Column, Column]:
    """Kind that a whole value has by its format, null if none, and how sure that is."""
    kind = F.when(value.rlike(f"^(?:{KEY}|{HEXADECIMAL})$"), KINDS.index("secret"))
    for name, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE)):
        kind = F.when(value.rlike(f"^(?:{pattern})$") & _holds(name, value), KINDS.index(name)).otherwise(kind)
    return kind, F.when(value.rlike(f"^{HEXADECIMAL}$"), 0.9).otherwise(1.0)


def score_patterns(pairs: DataFrame, rounds: int = 3, least_seeds: int = 5) -> DataFrame:
    """Score patterns (pattern, kind, score) from ``pairs`` (pattern, value, kind, sure), each pair once.

    ``kind`` is what a value is by its format, null if that says nothing, and ``sure`` how
    far to trust it. A pattern's score is the sum of its values' scores by one more than their number; a
    value's is the chance that one of its patterns is right. Patterns with fewer than ``least_seeds``
    values of known format are left out.
    """
    values = pairs.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = pairs.where("kind is not null").groupBy("pattern", "kind").agg(F.sum("sure").alias("known"), F.count("*").alias("seeds")).where(F.col("seeds") >= least_seeds)
    seeds = stored(seeds.join(values, "pattern"), "pattern-seeds")
    unknown = stored(pairs.where("kind is null").select("pattern", "value").join(seeds.select("pattern").distinct(), "pattern", "left_semi"), "pattern-values")
    scored = seeds.select("pattern", "kind", (F.col("known") / (F.col("n") + 1)).alias("score"))
    for _ in range(rounds - 1):
        # Values of a very common pattern are spread over parts, each with a copy of its scores.
        copies = scored.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        led = unknown.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(PARTS)).cast("int")).join(copies, ["pattern", "part"])
        likely = led.groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.999)))))).alias("likely"))
        # A value that one pattern alone has must not vouch for that pattern.
        held = led.select("pattern", "kind", "value", F.col("score").alias("own"))
        gained = held.join(likely, ["value", "kind"]).withColumn("others", 1 - (1 - F.col("likely")) / (1 - F.least("own", F.lit(0.999))))
        gained = gained.groupBy("pattern", "kind").agg(F.sum("others").alias("gained"))
        scored = stored(seeds.join(gained, ["pattern", "kind"], "left").select("pattern", "kind", ((F.col("known") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)).alias("score")), "pattern-scores")
    return scored


def find_personal_data(docs: DataFrame, least_score: float = 0.8, rounds: int = 3, least_seeds: int = 5) -> DataFrame:
    """Find identifiers in each text of ``docs`` (doc_id, text).

    Returns a row for each row given, with doc_id, base (what the formats of e-mail and IP
    addresses, cards and phone numbers say) and spans (these and what the patterns add). Both are arrays of
    kind (its place in ``KINDS``), start and end in characters, in that order. Null and empty texts have
    none. Repeated rows count once for the patterns, since each pair of words and value does.

    A pattern of at least ``least_score`` names its values, unless they overlap a span of known format.
    """
    formats = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = _places(rows, {**formats, "values": _VALUE, "keys": rf"(?<![0-9A-Za-z]){KEY}(?![0-9A-Za-z])"})
    base = F.concat(*[_spans(kind, _valid(kind)) for kind in formats])
    value = lambda x: F.regexp_replace(x["value"], r"[.!?)]+$", "")
    pattern = lambda x: F.lower(F.coalesce(F.nullif(F.regexp_extract(x["before"], _LABEL, 1), F.lit("")), F.nullif(F.regexp_extract(x["before"], _WORDS, 1), F.lit(""))))
    led = F.transform("values", lambda x: F.struct(pattern(x).alias("pattern"), value(x).alias("value"), x["start"].alias("start")))
    found = stored(
        found.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"), _spans("secret", F.col("keys")).alias("keys"),
            F.filter(led, lambda x: x["pattern"].isNotNull() & (x["value"] != "")).alias("led"),
        ),
        "personal-data",
    )
    places = found.select("row", "base", F.explode("led").alias("led")).select("row", "base", "led.*")
    kind, sure = _format(F.col("value"))
    pairs = stored(places.select("pattern", "value").distinct().select("pattern", "value", kind.alias("kind"), sure.alias("sure")), "pattern-pairs")
    best = score_patterns(pairs, rounds, least_seeds).where(F.col("score") >= least_score).groupBy("pattern").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    span = F.struct(F.col("kind").cast("int").alias("kind"), "start", (F.col("start") + F.length("value")).alias("end"))
    added = join_hot_keys(places, best, ["pattern"]).select("row", "base", span.alias("span"))
    added = added.where(~F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (F.col("span.start") < b["end"])))
    added = added.groupBy("row").agg(F.collect_set("span").alias("added"))
    everything = F.concat("base", F.array_union("keys", F.coalesce("added", F.array().cast("array<struct<kind: int, start: int, end: int>>"))))
    return found.join(added, "row", "left").select("doc_id", F.array_sort("base").alias("base"), F.array_sort(everything).alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
