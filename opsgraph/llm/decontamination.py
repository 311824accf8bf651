"""Benchmark decontamination by template canonicalisation.

Numbers, units and names are replaced by typed placeholders, so a benchmark item still matches
a document in which its values were changed. Windows of eight template words are joined by hash.
In the matched windows every value of the item must then have been replaced in one way only
(12 always by 15, say); a document that matches by its placeholders alone has no such mapping.
Added or removed words shift the windows behind them, so windows at near shifts count together.

Windows are made for few documents only. A text that holds an item has a certain share of its
windows, and so the rarest word of each of these. A first pass counts the benchmark's words in the
documents, a second finds the texts with such a rare word. The windows whose rarest word is the
commonest may be left out there, as long as a text could not hold the item by them alone. Texts are
told apart by a hash, so copies are checked once, and NULL or repeated doc_ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgraph.llm.text import WHITE
from opsgraph.session import checked_broadcast, materialize, passing_tables

WINDOW = 8
PLAIN = 4  # of a window's words are plain at least; items without such a window match by their original words
QUOTED = 20  # windows of an item are enough, however long it is: 27 words in a row
SHIFTS = 8  # words added or removed in all, to either side of the best matching part
UNITS = ("% ° $ € £ mm cm m km in ft yd mi mg g kg t oz lb ml l gal ms s sec min h hr hour hours day days week weeks "
         "month months year years mph kmh w kw kwh v a hz khz mhz ghz kb mb gb tb c f k usd eur gbp dollars euros "
         "cents percent meters metres miles kilometers kilometres grams kilograms pounds liters litres").split()
APART = r"[^\p{L}\p{N}]+"  # between the parts of words by which texts are searched first
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"


def _bare(word: Column) -> Column:
    """The lower-cased word without punctuation at its ends."""
    return F.lower(F.regexp_replace(word, r"^[\p{P}\p{S}&&[^%°$€£]]+|[\p{P}\p{S}&&[^%°$€£]]+$", ""))


def words_of(text: Column) -> Column:
    """The words of the text, as written, without those that are only punctuation."""
    return F.filter(F.split(text, WHITE), lambda w: w.rlike(r"[\p{L}\p{N}%°$€£]"))


def template(words: Column) -> Column:
    """Each word's placeholder, or the plain word.

    A number is a number. A unit follows a number. A name has a capital in front but doesn't
    begin a sentence.
    """
    def slot(at: Column) -> Column:
        word, before, bare = at["word"], at["before"], at["bare"]
        return (F.when(word.rlike(r"^[\p{P}\p{S}]*\p{N}[\p{N}.,:/\-]*[\p{P}\p{S}]*$"), NUMBER)
                .when(before.rlike(r"\p{N}") & bare.isin(UNITS), UNIT)
                .when(word.rlike(r"^\p{P}*\p{Lu}") & before.rlike(r"[^.!?:]$"), NAME)
                .otherwise(bare))
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), words), 1, F.size(words))
    return F.transform(F.arrays_zip(words.alias("word"), before.alias("before"), F.transform(words, _bare).alias("bare")), slot)


def _plain(slots: Column) -> Column:
    """The words that aren't placeholders."""
    return F.filter(slots, lambda w: ~w.isin(NUMBER, UNIT, NAME))


def _windows(rows: DataFrame, widths: list[int]) -> DataFrame:
    """A row for each window of `rows` (id, slots): id, n (words in all), at, width, window."""
    def spans(width: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("slots") - width, F.lit(0)))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(width).alias("width"),
                                                      F.xxhash64(F.slice("slots", i + 1, width)).alias("window")))
    return (rows.select("id", F.size("slots").alias("n"), F.explode(F.flatten(F.array(*map(spans, widths)))).alias("w"))
            .select("id", "n", "w.*").where("width <= n"))


def _cut(column: str, at: str) -> Column:
    return F.slice(column, F.col(at) + 1, F.col("width"))


def _needed(windows: Column, share: float) -> Column:
    """How many of an item's windows a text must have to hold it."""
    return F.least(F.ceil(share * windows), F.lit(QUOTED))


def _joined(parts: Column) -> Column:
    """The places and the values of the first part and of all others that agree with its values."""
    def add(one: Column, other: Column) -> Column:
        values = F.array_union(one["map"], other["map"])
        return F.when(_consistent(values), F.struct(F.array_union(one["places"], other["places"]).alias("places"),
                                                    values.alias("map"))).otherwise(one)
    return F.aggregate(parts, F.struct(F.col("places"), F.col("map")), add)


def _consistent(values: Column) -> Column:
    """Whether each value was replaced in one way only."""
    return F.size(F.array_distinct(values["was"])) == F.size(values)


def _rare_words(windows: DataFrame, seen: DataFrame, share: float) -> DataFrame:
    """Words of which every text has one that has enough of an item's windows."""
    words = windows.select("id", "at", F.explode(F.split(F.array_join("plain", " "), APART)).alias("word")).where("word != ''")
    known = materialize(words.select("word").distinct(), "benchmark-words")
    counts = seen.join(checked_broadcast(known, known.count()), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = words.join(materialize(counts, "benchmark-word-counts"), "word", "left").groupBy("id", "at").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
    item = Window.partitionBy("id")  # of one benchmark item at most
    return (rarest.withColumns({"place": F.row_number().over(item.orderBy(F.desc("rarest"), "at")),
                                "windows": F.count("*").over(item)})
            .where(F.col("place") >= _needed(F.col("windows"), share)).select("rarest.word").distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 share: float = 0.3) -> DataFrame:
    """(text_hash, item_id, windows, matched, reworded): texts that hold an item of `benchmark`.

    text_hash is xxhash64 of the text; see `matches` and `decontaminate`. A text holds an item if
    at least `share` of the item's windows, or QUOTED of them, match with one consistent mapping of its values;
    reworded says whether a value was changed. Items with fewer than eight words are one window;
    windows with fewer than four plain words don't count. Items without others, such as short
    questions, are found by their original words with all values, in any case and punctuation.
    NULL or empty texts hold nothing. Equal items are found under each of their ids.
    """
    items = benchmark.select(F.col(item).alias("id"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    items = items.withColumn("slots", template(F.col("words")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("slots") - WINDOW, F.lit(0)))
    templated = F.exists(starts, lambda i: F.size(_plain(F.slice("slots", i + 1, WINDOW))) >= PLAIN)
    items = materialize(items.withColumn("literal", ~templated).withColumn(
        "slots", F.when(templated, F.col("slots")).otherwise(F.transform("words", _bare))), "benchmark-items")
    widths = sorted({min(r[0], WINDOW) for r in items.select(F.size("slots")).distinct().collect()})
    if not widths:
        return items.selectExpr("0L AS text_hash", "id AS item_id", "0L AS windows", "0L AS matched", "false AS reworded")
    plain = _plain(F.col("template"))
    asked = (_windows(items, widths).where(F.col("width") == F.least("n", F.lit(WINDOW))).join(items, "id")
             .select("id", "literal", "at", "width", "window", _cut("words", "at").alias("values"), _cut("slots", "at").alias("template"))
             .where(F.col("literal") | (F.size(plain) >= PLAIN)))
    asked = materialize(asked, "benchmark-windows")
    texts = docs.select(F.xxhash64(text).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    seen = texts.select("id", F.explode(F.split(F.lower("text"), APART)).alias("word"))
    anchors = materialize(_rare_words(asked.withColumn("plain", plain), seen, share), "benchmark-anchors")
    suspects = materialize(seen.join(checked_broadcast(anchors, anchors.count()), "word", "left_semi")
                           .select("id").distinct(), "suspects")
    with passing_tables(docs.sparkSession) as keep:
        checked = materialize(texts.join(checked_broadcast(suspects, suspects.count()), "id").dropDuplicates(["id"])
                              .select("id", words_of(F.col("text")).alias("words")), "suspect-words")
        checked = keep(checked.withColumn("slots", template(F.col("words"))), "suspect-slots")
    made = _windows(checked, widths).withColumn("literal", F.lit(False))
    if exact := sorted({min(r[0], WINDOW) for r in items.where("literal").select(F.size("slots")).distinct().collect()}):
        original = checked.select("id", F.transform("words", _bare).alias("slots"))
        made = made.unionByName(_windows(original, exact).withColumn("literal", F.lit(True)))
    hits = materialize(
        made.select(F.col("id").alias("text_hash"), F.col("at").alias("there"), "width", "window", "literal")
        .join(checked_broadcast(asked, asked.count()), ["window", "width", "literal"]), "benchmark-hits")
    slots = F.filter(F.arrays_zip("template", "values", _cut("words", "there").alias("now")),
                     lambda p: p["template"].isin(NUMBER, UNIT, NAME))
    hits = hits.join(checked.select(F.col("id").alias("text_hash"), "words"), "text_hash").select(
        "text_hash", F.col("id").alias("item_id"), "at", (F.col("there") - F.col("at")).alias("shift"),
        F.transform(slots, lambda p: F.struct(_bare(p["values"]).alias("was"), _bare(p["now"]).alias("now"))).alias("values"))
    whole = asked.groupBy(F.col("id").alias("item_id")).agg(F.count("*").alias("windows"))
    mapping = F.array_distinct(F.flatten(F.collect_set("values")))  # of one item's words at most
    near = Window.partitionBy("text_hash", "item_id").orderBy("shift").rangeBetween(-SHIFTS, SHIFTS)
    part = F.struct(F.size("places").alias("n"), "shift", "places", "map")
    return (hits.groupBy("text_hash", "item_id", "shift").agg(F.collect_set("at").alias("places"), mapping.alias("map"))
            .where(_consistent(F.col("map")))
            .withColumn("parts", F.sort_array(F.collect_list(part).over(near), asc=False))
            .withColumn("all", _joined(F.col("parts")))
            .select("text_hash", "item_id", F.size("all.places").alias("matched"),
                    F.exists("all.map", lambda p: p["was"] != p["now"]).alias("reworded"))
            .groupBy("text_hash", "item_id").agg(F.max(F.struct("matched", "reworded")).alias("best"))
            .join(F.broadcast(whole) if whole.count() <= 500_000 else whole, "item_id")
            .where(F.col("best.matched") >= _needed(F.col("windows"), share))
            .select("text_hash", "item_id", "windows", F.col("best.matched").cast("long").alias("matched"), "best.reworded"))


def matches(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the text, a row for each benchmark item that a document holds."""
    with passing_tables(docs.sparkSession) as keep:
        found = keep(contaminated(docs, benchmark, text), "contaminated")
    return (docs.withColumn("text_hash", F.xxhash64(text)).drop(text)
            .join(checked_broadcast(found, found.count()), "text_hash").drop("text_hash"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    with passing_tables(docs.sparkSession) as keep:
        found = keep(contaminated(docs, benchmark, text).select("text_hash").distinct(), "contaminated")
    return (docs.withColumn("text_hash", F.xxhash64(text))
            .join(checked_broadcast(found, found.count()), "text_hash", "left_anti").drop("text_hash"))
