"""Benchmark questions inside training documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so that a question and its re-parameterised copies share their template.
Only capitals tell names, so texts are also compared with their names as plain words: a copy in other case is found too.
Items with stretches of little but numbers are also compared word for word, since placeholders alone would fit any calculation.
Windows of template words are hash-joined between documents and benchmark. A document that holds enough of an item's windows
is then checked slot by slot in the windows found: each value of the item must stand for one value of the document throughout.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import materialize
from rollcall.sources.tables import read_table

WINDOW = 8  # template words
LEAST_LITERAL = 5  # words of a window that must be no placeholders; of a shorter item, as large a share
LEAST_SHARE = 0.5  # of an item's windows that a document must hold
BROADCAST_WINDOWS = 500_000  # benchmark windows, of 40 bytes each, up to which they are sent to every executor

NUMBER, UNIT, NAME = -1, -2, -3
UNITS = """mm cm m km inch inches ft feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton tons ml l liter liters litre litres gallon
    gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years cent cents dollar dollars
    euro euros percent degrees mph kmh""".split()
PUNCTUATION = ".,;:!?()[]{}<>\"'|*%&$#"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever loop it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")), " +")


def value_of(word: Column) -> Column:
    """What a number, unit or name says, whatever its case and the punctuation around it."""
    return F.btrim(F.lower(word), F.lit(PUNCTUATION))


def starts_within(word: Column, first: str, last: str) -> Column:
    """Whether the first character lies in an ASCII range, by comparing whole words, which copies nothing."""
    return (word >= first) & (word < chr(ord(last) + 1))


def template_of(words: Column) -> Column:
    """One number per word: a hash of the lower-cased word without punctuation, or the type of a number's or unit's placeholder."""

    def one(word: Column, at: Column) -> Column:
        plain = F.translate(F.lower(word), PUNCTUATION, "")
        return (F.when(starts_within(word, "0", "9"), F.lit(NUMBER))
                .when(starts_within(F.get(words, at - 1), "0", "9") & plain.isin(UNITS), F.lit(UNIT))
                .otherwise(F.xxhash64(plain)))

    return F.transform(words, one)


def with_names(words: Column, template: Column) -> Column:
    """The template with placeholders for names too: capitalised words that follow no end of a sentence."""

    def one(word: Column, at: Column) -> Column:
        initial = F.substring(word, 1, 1)
        name = ~starts_within(word, "a", "z") & (F.lower(initial) != initial) & F.coalesce(~F.substring(F.get(words, at - 1), -1, 1).isin(".", "!", "?", ":", "|"), F.lit(False))
        of_word = F.get(template, at)
        return F.when(name & ~of_word.isin(NUMBER, UNIT), F.lit(NAME)).otherwise(of_word)

    return F.transform(words, one)


def with_values(words: Column, template: Column) -> Column:
    """The template with the hashes of numbers and units in place of their placeholders."""
    return F.transform(template, lambda of_word, at: F.when(of_word.isin(NUMBER, UNIT), F.xxhash64(F.translate(F.lower(F.get(words, at)), PUNCTUATION, "")))
                       .otherwise(of_word))


def windows_at(template: Column, places: Column, width: int = WINDOW) -> Column:
    """Place and hash of the windows that begin at ``places``. Reading single words, unlike ``slice``, copies no array."""
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(*[F.get(template, at + k) for k in range(width)]).alias("window")))


def all_places(template: Column, width: int = WINDOW) -> Column:
    """Where windows begin; a shorter template is one window."""
    return F.sequence(F.lit(0), F.greatest(F.size(template) - width, F.lit(0)))


def places_with(template: Column, kinds: list[int], width: int = WINDOW) -> Column:
    """Where windows begin that hold a placeholder of these kinds."""
    last = F.greatest(F.size(template) - width, F.lit(0))
    held = F.filter(F.sequence(F.lit(0), F.size(template) - 1), lambda at: F.get(template, at).isin(kinds))
    return F.array_distinct(F.flatten(F.transform(
        held, lambda at: F.sequence(F.least(F.greatest(at - width + 1, F.lit(0)), last), F.least(at, last)))))


def windows_in(words: Column, widths: list[int]) -> Column:
    """All windows, of each width, of the words of a text.

    Those with names come a second time with placeholders for them, and those with numbers or units once more without placeholders.
    """
    def windows(words: Column, plain: Column, named: Column, exact: Column) -> Column:
        return F.concat(*[windows_at(plain, all_places(plain, n), n) for n in widths], *[windows_at(named, places_with(named, [NAME], n), n) for n in widths],
                        *[windows_at(exact, places_with(plain, [NUMBER, UNIT], n), n) for n in widths])

    return let(words, lambda words: let(template_of(words), lambda plain: let(with_names(words, plain), lambda named: let(
        with_values(words, plain), lambda exact: windows(words, plain, named, exact)))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Returns doc_id, item_id, share
    (of the item's windows found in the document), first_word (where the item would begin in the document) and changed
    (whether numbers, names or units differ in every place that holds the item). Null and blank texts and null ids match nothing.
    Repeated rows give one pair, and an empty table gives an empty result. What is made mostly of placeholders counts only where it
    stands word for word.
    """
    items = benchmark.where("item_id is not null and trim(text) != ''").select("item_id", words_of(F.col("text")).alias("item_words"))
    items = items.distinct().withColumn("plain", let(F.col("item_words"), template_of))
    items = materialize(items.withColumn("item_template", with_names(F.col("item_words"), F.col("plain"))), "benchmark-items")
    # An item with names or numbers has several templates, of which a document may match any.
    exact = items.where(F.exists("plain", lambda x: x.isin(NUMBER, UNIT)))
    templates = items.withColumns({"kind": F.lit("plain"), "template": F.col("plain")}).union(
        items.where(F.array_contains("item_template", NAME)).withColumns({"kind": F.lit("named"), "template": F.col("item_template")})).union(
        exact.withColumns({"kind": F.lit("exact"), "template": with_values(F.col("item_words"), F.col("plain"))}))
    windows = templates.select("*", F.inline(windows_at(F.col("template"), all_places(F.col("template")))).alias("item_at", "window"))
    literal = F.size(F.filter(F.slice("template", F.col("item_at") + 1, F.lit(WINDOW)), lambda x: ~x.isin(NUMBER, UNIT, NAME)))
    slots = F.filter(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.get("item_template", F.col("item_at") + k).isin(NUMBER, UNIT, NAME))
    slots = F.transform(slots, lambda k: F.struct(k.alias("k"), value_of(F.get("item_words", F.col("item_at") + k)).alias("item")))
    windows = windows.where(literal * WINDOW >= LEAST_LITERAL * F.least(F.size("template"), F.lit(WINDOW))).select(
        "item_id", "kind", "item_at", "window", F.size("item_words").alias("n_words"), slots.alias("slots"))
    slotted = materialize(windows, "benchmark-windows")
    windows = slotted.select("item_id", "kind", "item_at", "window", "n_words")
    # An item shorter than a window is one window of its own length; at most seven such lengths occur.
    widths = [WINDOW, *(n for (n,) in slotted.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect())]
    sizes = slotted.groupBy("item_id", "kind").agg(F.countDistinct("window").alias("n_windows"), F.max("n_words").alias("n_words"))

    rows = docs.where("doc_id is not null and trim(text) != ''").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = rows.select("doc_id", "text_key", F.inline(windows_in(words_of(F.col("text")), widths)).alias("doc_at", "window"))
    few = windows.count() <= BROADCAST_WINDOWS
    found = found.join(F.broadcast(windows) if few else windows, "window")
    # Each stretch of twice the item's length is a place where it may stand; they overlap, so that one of them holds it whole.
    stretch = F.floor((F.col("doc_at") - F.col("item_at")) / F.col("n_words"))
    found = found.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    found = found.groupBy("doc_id", "text_key", "item_id", "kind", "stretch").agg(
        F.countDistinct("window").alias("n_found"), F.mode(F.col("doc_at") - F.col("item_at"), deterministic=True).alias("first_word"))
    found = found.join(sizes, ["item_id", "kind"]).withColumn("share", F.col("n_found") / F.col("n_windows")).where(F.col("share") >= least_share)
    found = found.groupBy("doc_id", "text_key", "item_id", "first_word").agg(F.max("share").alias("share"), F.max("n_words").alias("n_words"))
    found = materialize(found, "leak-candidates")

    # Around the place of the item, each of its windows is looked up where it stands, since added or dropped words shift those behind them.
    half = F.floor(F.col("n_words") / 2).cast("int")
    held = rows.join(found, ["doc_id", "text_key"]).withColumn("begin", F.greatest(F.col("first_word") - half - 1, F.lit(0)))
    held = held.withColumn("piece", F.slice(words_of(F.col("text")), F.col("begin") + 1, F.col("n_words") + 2 * half + 2)).drop("text")
    held = held.select("*", F.inline(windows_in(F.col("piece"), widths)).alias("at", "window"))
    held = held.withColumn("piece", F.slice("piece", F.col("at") + 1, F.lit(WINDOW))).join(slotted.drop("kind", "n_words"), ["item_id", "window"])
    held = held.withColumn("shift", F.abs(F.col("begin") + F.col("at") - F.col("item_at") - F.col("first_word"))).where(F.col("shift") <= half)
    values = F.transform("slots", lambda s: F.struct(s["item"].alias("item"), value_of(F.get("piece", s["k"])).alias("doc")))
    held = held.groupBy("doc_id", "text_key", "item_id", "share", "first_word", "item_at").agg(F.min_by(values, F.struct("shift", "at")).alias("values"))
    held = held.groupBy("doc_id", "text_key", "item_id", "share", "first_word").agg(F.array_distinct(F.flatten(F.collect_list("values"))).alias("values"))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item"])))
    changed = F.exists("values", lambda v: v["doc"] != v["item"])
    return held.where(consistent).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min("first_word").alias("first_word"), F.min(changed).alias("changed"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` that hold an item of ``benchmark``, with the item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
