"""Finding personal data by formats, and by the contexts in which such data stands.

Addresses, card and phone numbers with a fixed format are the seeds. The words beside them
become patterns, which are judged by everything that stands in them: a pattern is trusted
when nearly all of it is known personal data. Any other word in the context of a trusted
pattern is then found, whatever it looks like. Found identifiers that stand mostly in such
contexts are known from then on and open further patterns, until no new one is trusted. A
pattern is judged only before it is trusted, so nothing it has found itself speaks for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffsieve.llm.bitmap import bit_test
from chaffsieve.session import stored, with_column_once

#: Kinds in their order, each with the format of a candidate and what the candidate must pass.
#: Look-behinds and possessive loops keep long runs of digits or letters linear.
KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Known personal data is masked: each character gets a private one, so places and differences stay.
PLAIN = "".join(map(chr, range(0x20, 0x7F)))
PRIVATE = "".join(chr(0xE000 + ord(c)) for c in PLAIN)
MASK = f"{PRIVATE[0]}-{PRIVATE[-1]}"
#: Masked personal data, or a word without the punctuation around it.
WORD = rf"[{MASK}]++|[\p{{L}}\p{{M}}\p{{N}}_](?:[^\x20\x09-\x0D{MASK}]*[\p{{L}}\p{{M}}\p{{N}}_])?"
TRUSTED, LEAST_KNOWN = 0.95, 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before, after): all matches from left to right, in code points.

    ``before`` and ``after`` are the texts up to the neighbouring matches.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # zipped, so that the text is split once and not for every match
    zipped = F.arrays_zip(found, gaps, F.slice(gaps, 2, 2**31 - 1))
    parts = F.filter(F.transform(zipped, lambda p: F.struct(
        p["0"].alias("value"), p["1"].alias("before"), p["2"].alias("after"))), lambda p: p["value"].isNotNull())
    spans = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.char_length(p["before"])
        end = start + F.char_length(p["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before"),
            p["after"].alias("after")))).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add, lambda done: done["spans"])


def formatted_spans(text: Column) -> Column:
    """Sorted array of (start, rank, end, kind, value) of all personal data with a known format."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def of(rank: int, kind: str) -> Column:
        good = F.filter(located(text, FORMATS[kind]), lambda s: _passes(kind, s["value"]))
        spans = F.transform(good, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value")))
        return F.when(F.contains(text, F.lit(MARKS[kind])), spans).otherwise(none)

    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)]))


def _masked(text: Column, known: Column) -> Column:
    def hide(done: Column, k: Column) -> Column:
        return F.overlay(done, F.translate(k["value"], PLAIN, PRIVATE), k["start"] + 1)

    return F.aggregate(known, text, hide)


def _split(marked: DataFrame) -> DataFrame:
    """``marked`` with ``words`` and ``gaps``, the texts before, between and after the words."""
    return with_column_once(with_column_once(marked, "words", F.regexp_extract_all("masked", F.lit(WORD), F.lit(0))),
                            "gaps", F.split("masked", WORD, -1))


def _start(at: Column) -> Column:
    """Where word number ``at`` begins, in code points."""
    return (F.char_length(F.array_join(F.slice("words", 1, at), ""))
            + F.char_length(F.array_join(F.slice("gaps", 1, at + 1), "")))


def _is_known(word: Column) -> Column:
    return word.between(PRIVATE[0], chr(ord(PRIVATE[-1]) + 1))


def _alike(word: Column) -> Column:
    """A hash of ``word`` in lower case with all digits alike."""
    return F.xxhash64(F.translate(F.lower(word), "123456789", "0" * 9))


def _in_context(marked: DataFrame, beside: Callable[[Column], Column] | None = None) -> DataFrame:
    """(row, at, value, seed, beside, pattern): every word and seed once for each neighbouring word.

    ``beside`` is the neighbour's hash. A pattern is the neighbour, its side and the punctuation that
    touches it, as one hash. Personal data is no context. With the argument ``beside`` only neighbours
    whose hash passes this test are looked at.
    """
    def touching(gap: Column, end: str) -> Column:
        return F.when(gap == " ", "").otherwise(F.regexp_extract(gap, end, 0))

    def around(neighbour: Column, at: Column) -> Column:
        def seen(side: str, place: Column, punctuation: Column) -> Column:
            value = F.get("words", place)
            return F.struct(place.alias("at"), value.alias("value"), _is_known(value).alias("seed"), _alike(neighbour).alias("beside"),
                            F.xxhash64(F.lit(side), _alike(neighbour), punctuation).alias("pattern"))

        looked_at = ~_is_known(neighbour)
        if beside is not None:
            looked_at = beside(_alike(neighbour)) & looked_at
        return F.when(looked_at, F.array(
            seen("after", at + 1, touching(F.get("gaps", at + 1), r"^[^\x20\x09-\x0D]*+")),
            seen("before", at - 1, touching(F.get("gaps", at), r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*+$"))))

    return (_split(marked).select("row", F.explode(F.flatten(F.array_compact(F.transform("words", around)))).alias("w"))
            .select("row", "w.*").filter("value is not null"))


def _mostly_known(words: DataFrame, sure: DataFrame) -> DataFrame:
    """(pattern, beside): those with ``LEAST_KNOWN`` different known identifiers and little else.

    The share ``TRUSTED`` must hold for the different words in the context and for all their
    occurrences, so that neither one frequent identifier nor one frequent word decides.
    """
    counts = words.groupBy("pattern", "beside", "value", "seed").agg(F.count("*").alias("n")).join(
        sure.select("value", F.lit(True).alias("sure")), "value", "left")
    known = (F.col("seed") | F.coalesce("sure", F.lit(False))).cast("int")
    return counts.groupBy("pattern", "beside").agg(
        F.sum(known).alias("known"), F.avg(known).alias("different"), (F.sum(known * F.col("n")) / F.sum("n")).alias("all"),
    ).filter((F.col("known") >= LEAST_KNOWN) & (F.least("different", "all") >= TRUSTED)).select("pattern", "beside")


def found_by_context(marked: DataFrame) -> DataFrame:
    """(row, at): the words in trusted contexts that have no known format, by their number in the text.

    ``marked`` is a stored table of row, masked and known.
    """
    spark = marked.sparkSession
    sure = spark.createDataFrame([], "value string")
    found = spark.createDataFrame([], "row long, at int, value string")
    trusted = spark.createDataFrame([], "pattern long, beside long")
    near = marked.filter(F.size("known") > 0)
    while True:
        # All known identifiers are in these rows, other words also elsewhere: what has too many here is out.
        around = _in_context(near)
        hopeful = stored(_mostly_known(around, sure).join(trusted, "pattern", "left_anti"), "personal-hopeful")
        if hopeful.isEmpty():
            return found.select("row", "at").distinct()
        inside = stored(_in_context(marked, bit_test(hopeful.select("beside"))).join(hopeful.select("pattern"), "pattern"),
                        "personal-contexts")
        new = stored(_mostly_known(inside, sure), "personal-patterns")
        if new.isEmpty():
            return found.select("row", "at").distinct()
        trusted = trusted.unionByName(new)
        found = stored(found.unionByName(inside.filter("not seed").join(new, "pattern").select("row", "at", "value"))
                       .distinct(), "personal-found")
        maybe_found = bit_test(found.select(F.xxhash64("value")))
        words = F.filter("words", lambda w: maybe_found(F.xxhash64(w)))
        everywhere = stored(_split(marked).select("row", F.explode(words).alias("value"))
                            .join(found.select("value").distinct(), "value").groupBy("row", "value")
                            .agg(F.count("*").alias("n")), "personal-occurrences")
        sure = stored(everywhere.groupBy("value").agg(F.sum("n").alias("n"))
                      .join(found.groupBy("value").agg(F.count("*").alias("trusted")), "value")
                      .filter(F.col("trusted") * 2 >= F.col("n")).select("value"), "personal-sure")
        rows = everywhere.join(sure, "value").select("row").union(marked.filter(F.size("known") > 0).select("row"))
        near = marked.join(rows.distinct(), "row")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its column ``text``, with ``known`` and ``spans``, sorted arrays of (start, rank, end, kind, value).

    ``known`` are the spans with a known format, ``spans`` also those found by context, of the
    kind ``id``. Starts and ends count code points, ends are exclusive. Null and empty texts
    have no spans. Repeated rows are treated alike; columns named known or spans are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "known", "spans")]
    whole = docs.select(F.struct(*kept).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    known = with_column_once(whole, "known", formatted_spans(F.col("text")))
    marked = stored(known.select("doc", "known", _masked(F.col("text"), F.col("known")).alias("masked"),
                                 F.monotonically_increasing_id().alias("row")), "personal-spans")
    # stored, so that a few places do not shuffle all texts
    places = stored(found_by_context(marked.select("row", "masked", "known")).groupBy("row")
                    .agg(F.collect_list("at").alias("places")), "personal-places")
    found = _split(marked.select("row", "masked").join(places, "row")).select(F.col("row").alias("of"), F.transform(
        "places", lambda at: F.struct(
            _start(at).alias("start"), F.lit(len(KINDS)).alias("rank"),
            (_start(at) + F.char_length(F.get("words", at))).alias("end"), F.lit("id").alias("kind"),
            F.get("words", at).alias("value"))).alias("more"))
    return marked.join(found, F.col("row") == F.col("of"), "left").select(
        "doc.*", "known", F.when(F.col("more").isNull(), F.col("known"))
        .otherwise(F.array_sort(F.concat("known", "more"))).alias("spans"))


def written(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind and all places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select("doc_id", *map(count, KINDS), F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                                           written(F.col("spans")).alias("spans"))
