"""Find secrets in text with DataFrame functions alone.

Three patterns find secrets of known form. For the others, two character Markov
models, one of random strings and one of ordinary words and identifiers, are fitted
to labelled samples; a run of characters that the first explains much better than
the second is a secret too.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Secrets of known form: pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
#: Runs of characters that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MARKS = "+/_=-"  # those of them that aren't letters or digits
FIRST, CODES = 32, 95  # printable ASCII
RUN = 256  # places cut out of a text together


def random_strings(spark, count: int = 3_000) -> DataFrame:
    """Labelled random strings in the usual spellings: hex, base 64, and capitals with digits."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    spellings = F.array(digest, coded, F.translate(F.upper(coded), "+/=", ""))
    return spark.range(count).select(F.explode(spellings).alias("token"), F.lit(True).alias("random"))


def ordinary_words(docs: DataFrame, documents: int = 2_000) -> DataFrame:
    """Labelled runs of candidate characters from about ``documents`` texts, picked by a hash of their ids.

    Runs in which a letter follows a digit, or five digits a letter, may be secrets and
    are left out. Each word also comes as it would stand in a constant, a path, a
    name in camel case and a path or query of keys and values, and one in eight brings
    a divider, so that none of these pass for random strings in texts that hold few.
    """
    every = max(1, docs.count() // documents)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    runs = picked.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]+"), F.lit(0))).alias("run")).where(~F.col("run").rlike("[0-9][A-Za-z]|[A-Za-z][0-9]{5}"))
    slash, line, equals, plus = map(F.lit, "/_=+")
    word = F.regexp_extract("run", "[A-Za-z0-9_-]+", 0)
    dividers = F.array(*[F.lit((a + b) * 10) for a in MARKS for b in MARKS])
    number = F.pmod(F.xxhash64("run"), F.lit(8 * len(MARKS) ** 2)).cast("int")
    spellings = F.array(
        "run",
        F.concat(line, F.upper("word"), line),
        F.concat(slash, "word", slash),
        F.concat("word", F.initcap("word")),
        F.concat(slash, "word", equals, "word", slash),
        F.concat("word", plus, "word"),
        F.get(dividers, number),
    )
    return runs.withColumn("word", word).select(F.explode(spellings).alias("token"), F.lit(False).alias("random"))


def fit_model(labelled: DataFrame) -> list[float]:
    """Log ratio of the chance of each character pair in random and in ordinary strings.

    ``labelled`` has token and random (boolean). Entry ``a * 95 + b`` is for the
    printable characters a and b. Without samples of either kind every ratio is 0.
    """
    pairs = (
        labelled.where(F.length("token") > 1)
        .select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda k: F.substring("token", k, F.lit(2)))).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .where(F.col("pair").rlike(r"\A[\x20-\x7E]{2}\z"))
        .collect()
    )
    seen = {True: {}, False: {}}
    for row in pairs:
        seen[row.random][row.pair] = row["count"]
    if not seen[True] or not seen[False]:
        return [0.0] * CODES**2

    def chance(kind: bool) -> list[float]:
        # A rare first character says little of the second, whose overall frequency then counts.
        counts = [[seen[kind].get(chr(FIRST + a) + chr(FIRST + b), 0) for b in range(CODES)] for a in range(CODES)]
        overall = [sum(column) + 0.1 for column in zip(*counts)]
        return [(n + 5 * o / sum(overall)) / (sum(row) + 5) for row in counts for n, o in zip(row, overall)]

    return [math.log(r / o) for r, o in zip(chance(True), chance(False))]


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains a token, in nats."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def add(seen: Column, character: Column) -> Column:
        code = F.ascii(character) - FIRST
        step = F.coalesce(F.get(table, seen["code"] * CODES + code), F.lit(0.0))
        return F.struct(code.alias("code"), (seen["total"] + F.when(seen["code"] >= 0, step).otherwise(0.0)).alias("total"))

    return F.aggregate(F.split(token, ""), F.struct(F.lit(-1).alias("code"), F.lit(0.0).alias("total")), add)["total"]


def _cut(text: Column, pattern: str) -> Column:
    """The text in pieces of two parts: ``between``, and ``found``, a match of the pattern or null at the end."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(between.alias("between"), found.alias("found"))


def _spans(pieces: Column, kind: str) -> Column:
    """Kind, start, end (code points, end exclusive) and text of every match in the pieces."""

    # Starts are gathered as text, in short stretches, as adding to an array or a long text copies all of it.
    def add(seen: Column, piece: Column) -> Column:
        start = seen["end"] + F.length(piece["between"])
        grown = F.concat(seen["short"], start.cast("string"), F.lit(","))
        full = F.length(grown) > 4000
        return F.struct(
            (start + F.length(piece["found"])).alias("end"),
            F.when(full, F.concat(seen["long"], grown)).otherwise(seen["long"]).alias("long"),
            F.when(full, "").otherwise(grown).alias("short"),
        )

    matches = F.filter(pieces, lambda p: p["found"].isNotNull())
    begin = F.struct(F.lit(0).alias("end"), F.lit("").alias("long"), F.lit("").alias("short"))
    starts = F.split(F.aggregate(matches, begin, add, lambda seen: F.concat(seen["long"], seen["short"])), ",")

    def span(match: Column) -> Column:
        start = match["start"].cast("int")
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match["found"])).alias("end"), match["found"].alias("found"))

    # The text of starts ends in a comma, so that one more piece than matches comes out of it.
    return F.transform(F.filter(F.arrays_zip(starts.alias("start"), matches["found"].alias("found")), lambda m: m["found"].isNotNull()), span)


def _long_enough(found: Column, kind: str) -> Column:
    pattern, group, length = PATTERNS[kind]
    return F.length(F.regexp_extract(found, pattern, group)) >= length


def _blanked(text: Column, kind: str) -> Column:
    """The text with blanks in place of secrets of a known form, so that all other places stay the same."""
    blank = lambda found: F.when(_long_enough(found, kind), F.repeat(F.lit(" "), F.length(found))).otherwise(found)
    whole = F.array_join(F.transform(_cut(text, PATTERNS[kind][0]), lambda p: F.concat(p["between"], F.coalesce(blank(p["found"]), F.lit("")))), "")
    return F.when(text.rlike(PATTERNS[kind][0]), whole).otherwise(text)


def find_secrets(docs: DataFrame, model: list[float], least: float = 25.0) -> DataFrame:
    """Add ``spans``: kind, start and end of every secret, by start and then kind.

    Places count code points; the end is exclusive. Spans of known form may overlap
    each other. The models add runs of 20 characters or more outside them with a log
    ratio of at least ``least``. A null text has no spans. Replaces a column of that
    name.
    """
    kinds = list(PATTERNS)
    rank = lambda kind: F.array_position(F.array(*map(F.lit, [*kinds, RANDOM])), kind)
    none = F.expr("cast(array() as array<struct<kind:string, start:int, end:int, found:string>>)")

    def spans_of(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
        return F.when(text.rlike(pattern), F.filter(_spans(_cut(text, pattern), kind), lambda s: keep(s["found"]))).otherwise(none)

    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[spans_of(text, k, PATTERNS[k][0], lambda found, k=k: _long_enough(found, k)) for k in kinds])
    kept = docs.drop("spans").withColumns({"_base": base, "_rest": text})
    for kind in kinds:
        kept = kept.withColumn("_rest", _blanked(F.col("_rest"), kind))
    judged = spans_of(F.col("_rest"), RANDOM, CANDIDATE, lambda found: log_ratio(found, model) >= least)
    ordered = F.array_sort(F.transform(F.concat("_base", "_random"), lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return kept.withColumn("_random", judged).withColumn("spans", spans).drop("_base", "_rest", "_random")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every span of ``text`` by ``mark`` and drop ``spans``; overlapping spans become one mark."""

    # What stays, as places "start:end,". They are gathered like the starts in ``_spans``.
    def keep(seen: Column, span: Column) -> Column:
        fresh = span["start"] >= seen["end"]
        grown = F.when(fresh, F.concat(seen["short"], seen["end"].cast("string"), F.lit(":"), span["start"].cast("string"), F.lit(","))).otherwise(seen["short"])
        full = F.length(grown) > 4000
        return F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            F.when(full, F.concat(seen["long"], grown)).otherwise(seen["long"]).alias("long"),
            F.when(full, "").otherwise(grown).alias("short"),
        )

    begin = F.struct(F.lit(0).alias("end"), F.lit("").alias("long"), F.lit("").alias("short"))
    last = lambda seen: F.concat(seen["long"], seen["short"], seen["end"].cast("string"), F.lit(":"), F.length("text").cast("string"))
    places = F.transform(
        F.split(F.aggregate("spans", begin, keep, last), ","),
        lambda p: F.struct(F.substring_index(p, ":", 1).cast("int").alias("start"), F.substring_index(p, ":", -1).cast("int").alias("end")),
    )

    # Finding a place takes time in proportion to the text before it, so runs of places are cut out first.
    def run_of(places: Column, first: Column) -> Column:
        run = F.slice(places, first + 1, RUN)
        low = F.get(run, F.lit(0))["start"]
        return F.struct(run.alias("places"), low.alias("low"), F.substring("text", low + 1, F.element_at(run, -1)["end"] - low).alias("part"))

    def pieces(run: Column) -> Column:
        return F.array_join(F.transform(run["places"], lambda p: F.substring(run["part"], p["start"] - run["low"] + 1, p["end"] - p["start"])), mark)

    runs = lambda places: F.transform(F.sequence(F.lit(0), F.size(places) - 1, F.lit(RUN)), lambda first: run_of(places, first))
    clean = F.array_join(F.transform(F.flatten(F.transform(F.array(places), runs)), pieces), mark)
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("spans")
