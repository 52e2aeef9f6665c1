"""Benchmark questions found in documents, also when their numbers, units or names were exchanged.

Words become a template: numbers, units and names turn into typed placeholders, the others lose case and
punctuation. Windows of the templates are joined by hash. What the placeholders stand for is then
compared: in a copied question each value of the benchmark is always exchanged for the same value.
Text that is all in capitals or all in small letters shows no names, so benchmark items are also read
without names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.columns import without_documents

SPACE = r"[\x20\x09-\x0D]+"
PUNCTUATION = ".,;:!?()[]{}\"'`*_<>|“”„«»¿¡…-"
UNITS = "mm cm m km g kg t ml l s min h mph km/h % $ € £ usd eur hours minutes seconds days miles feet inches pounds dollars euros".split()
# Rows of benchmark windows that are small enough to send to every executor.
BROADCAST_ROWS = 1_000_000
# A text and an item as it is read. Rows that repeat a doc_id with another text have another text_id.
PAIR = ["doc_id", "text_id", "item_id", "reading"]


def _words(text: Column) -> Column:
    """Words without punctuation at their ends; what is punctuation only is no word."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: w != "")


def _template(word: Column) -> Column:
    """The word's typed placeholder, or the word in lower case."""
    lower = F.lower(word)
    return (
        F.when(word.rlike("^[^\\p{L}]*[0-9]"), "<number>")
        .when(lower.isin(UNITS), "<unit>")
        .when(word.rlike("^\\p{Lu}\\p{Ll}"), "<name>")
        .otherwise(lower)
    )


def _runs(codes: str, size: int) -> Column:
    """Hashes of every run of `size` codes of an array."""
    hashes = F.transform(codes, lambda _, i: F.xxhash64(*[F.get(codes, i + k) for k in range(size)]))
    return F.slice(hashes, 1, F.greatest(F.size(codes) - size + 1, F.lit(0)))


def _with_runs(texts: DataFrame, size: int) -> DataFrame:
    """Add `runs`, the hashes of the templates of every window of `words`."""
    texts = texts.withColumn("_codes", F.transform("words", lambda w: F.xxhash64(_template(w))))
    return texts.withColumn("runs", _runs("_codes", size)).drop("_codes")


def _places(texts: DataFrame) -> DataFrame:
    """Replace `runs` by a row for each of its hashes: its place `at` and the hash `code`."""
    # The outer form, as Spark would filter the plain one by the length of `runs` and compute it twice for that.
    return texts.select("*", F.posexplode_outer("runs").alias("at", "code")).drop("runs").where("code is not null")


def _found(texts: DataFrame, content: str, codes: DataFrame, small: bool) -> DataFrame:
    """Join texts (doc_id, text_id, `content`, runs) with `codes` by every hash in `runs`.

    `content` is as long as the text, so it must not be shuffled with each hash, nor for texts where nothing is found.
    """
    if small:
        # Without a shuffle the hashes of a text share its one row.
        return _places(texts).join(F.broadcast(codes), "code")
    return _places(texts.drop(content)).join(codes, "code").join(texts.drop("runs"), ["doc_id", "text_id"])


def _word_for_word(documents: DataFrame, items: DataFrame, window: int) -> DataFrame | None:
    """Pairs doc_id, item_id where the document holds all words of the item in a row; None without items.

    Both meet by the hash of the item's first words, `window` at most, and are then compared whole.
    """
    lower = lambda words: F.transform(words, F.lower)
    codes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    spaced = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    items = items.select("item_id", lower("item_words").alias("item_words"), F.least(F.size("item_words"), F.lit(window)).alias("size"))
    counts = {row["size"]: row["count"] for row in items.groupBy("size").count().collect()}
    if not counts:
        return None
    first = F.coalesce(*[F.when(F.col("size") == size, F.get(_runs("codes", size), F.lit(0))) for size in counts])
    items = items.withColumn("codes", codes("item_words")).select("item_id", spaced("item_words").alias("item"), first.alias("code"))
    texts = documents.select("doc_id", "text_id", lower(_words(F.col("text"))).alias("words"))
    texts = texts.select("doc_id", "text_id", spaced("words").alias("document"), codes("words").alias("codes"))
    runs = F.array_distinct(F.flatten(F.array(*[_runs("codes", size) for size in counts]))).alias("runs")
    found = _found(texts.select("doc_id", "text_id", "document", runs), "document", items, sum(counts.values()) <= BROADCAST_ROWS)
    return found.where(F.contains("document", "item")).select("doc_id", "item_id")


def _count_windows(hits: str) -> Column:
    """How many windows of the item an array of hits has."""
    return F.size(F.array_distinct(F.col(hits)["item_at"]))


def _first_of_each(hits: Column) -> Column:
    """The lowest hit of each window of the item; `item_at` is the hits' first field."""
    # The array of one element binds the sorted hits, which are then sorted once.
    first = lambda s: F.filter(s, lambda h, i: (i == 0) | (F.get(s, i - 1)["item_at"] != h["item_at"]))
    return F.transform(F.array(F.array_sort(hits)), first)[0]


def _copies(pairs: DataFrame, least: Column) -> DataFrame:
    """Replace `hits` by `copies`: for each copy of the item in the document, a place and its words for each window found.

    Windows of one copy have the same shift (place in the document less place in the item) until a word is
    added or left out. So each shift takes its own hits, and from shifts less than an item away those
    that keep the item's order. What is scattered over the document counts as a copy too, by first places.
    """
    # Shifts meet in bands as wide as the item, each with the bands beside it, so that many copies take time in proportion.
    # The band null has the whole document and no shift: all its hits are as near, so the first places are taken.
    hits = pairs.select(*PAIR, "total", "length", F.explode("hits").alias("hit")).withColumn("shift", F.col("hit.at") - F.col("hit.item_at"))
    own = F.floor(F.col("shift") / F.col("length"))
    near = hits.select("*", own.alias("own"), F.explode(F.array(F.lit(None), own - 1, own, own + 1)).alias("band"))
    near = near.groupBy(*PAIR, "total", "length", "band").agg(
        F.collect_list(F.struct("hit.item_at", "hit.at", "hit.passage", "shift")).alias("near"),
        F.collect_set(F.when(F.col("own") == F.col("band"), F.col("shift"))).alias("shifts"),
    )
    near = near.where(_count_windows("near") >= least).withColumn("shift", F.explode_outer("shifts")).where("shift is not null or band is null")
    near = near.withColumn("on", F.filter("near", lambda h: h["shift"] == F.col("shift"))["item_at"])

    def in_order(hit: Column) -> Column:
        """Whether no window of the shift lies between the hit's window and the one that the shift has at its place."""
        ends = hit["item_at"], hit["at"] - F.col("shift")
        return ~F.exists("on", lambda g: g.between(F.least(*ends), F.greatest(*ends)))

    away = lambda h: F.coalesce(F.abs(h["shift"] - F.col("shift")), F.lit(0))
    kept = F.filter("near", lambda h: (away(h) == 0) | ((away(h) < F.col("length")) & in_order(h)))
    fields = lambda h, *names: [h[name].alias(name) for name in names]
    nearest = _first_of_each(F.transform(kept, lambda h: F.struct(*fields(h, "item_at"), away(h).alias("away"), *fields(h, "at", "passage"))))
    copies = near.select(*PAIR, "total", "length", F.transform(nearest, lambda h: F.struct(*fields(h, "item_at", "at", "passage"))).alias("copy"))
    return copies.where(F.size("copy") >= least).groupBy(*PAIR, "total").agg(F.collect_set("copy").alias("copies"))


def find_benchmark_copies(documents: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, share, exchanged.

    `share` is the part of the item's windows found in the document, `least_share` or more; `exchanged` says
    how many of its values differ there. Each copy in a document is judged on its own, and the fullest counts:
    no value of the item may stand for two values of the copy; letter case makes no difference. Windows with more placeholders than words
    would match by chance and aren't used. Items without a usable window, such as short questions and lists of
    names, are found where a document holds all their words in a row; an item of one word is found wherever that
    word is. Null and empty texts match nothing; repeated rows count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("item_words")).distinct()
    # Reading 0 has placeholders for names, reading 1 doesn't.
    read = items.select("item_id", F.posexplode(F.array("item_words", F.transform("item_words", F.lower))).alias("reading", "read"))
    plain = F.filter(F.slice("read", F.col("at") + 1, window), lambda w: ~F.startswith(_template(w), F.lit("<")))
    windows = _places(_with_runs(read.withColumn("words", F.col("read")), window)).where(F.size(plain) * 2 >= window)
    windows = windows.select("item_id", "reading", F.col("at").alias("item_at"), "code")
    totals = windows.groupBy("item_id", "reading").agg(F.count("*").alias("total"), (F.max("item_at") + 1).alias("length"))

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text").where("doc_id is not null")
    texts = _with_runs(known.select("doc_id", "text_id", _words(F.col("text")).alias("words")), window)
    # The words of the windows found are all that is needed of the texts from here on.
    passage = F.array_join(F.slice("words", F.col("at") + 1, window), " ").alias("passage")
    hits = _found(texts, "words", windows, windows.count() <= BROADCAST_ROWS).select(*PAIR, F.struct("item_at", "at", passage).alias("hit"))
    hits = hits.groupBy(*PAIR).agg(F.collect_set("hit").alias("hits")).join(totals, ["item_id", "reading"])
    least = F.col("total") * least_share
    copies = _copies(hits.where(_count_windows("hits") >= least), least).join(items, "item_id")

    def slots_of(copy: Column) -> Column:
        value = lambda p: lambda word, k: F.struct(F.get("item_words", p["item_at"] + k).alias("item"), F.lower(word).alias("document"))
        pairs = F.array_distinct(F.flatten(F.transform(copy, lambda p: F.transform(F.split(p["passage"], " "), value(p)))))
        return F.filter(pairs, lambda s: F.startswith(_template(s["item"]), F.lit("<")))

    judged = F.transform("copies", lambda c: F.struct((F.size(c) / F.col("total")).alias("share"), slots_of(c).alias("slots")))
    exchanged = F.size(F.filter("copy.slots", lambda s: F.lower(s["item"]) != s["document"]))
    found = (
        copies.select(*PAIR, F.explode(judged).alias("copy"))
        .where(F.size("copy.slots") == F.size(F.array_distinct(F.transform("copy.slots", lambda s: s["item"]))))
        .groupBy("doc_id", "item_id", "reading")
        .agg(F.max(F.struct("copy.share", (-exchanged).alias("kept"))).alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.kept")).alias("exchanged"), F.lit(False).alias("exact"))
    )
    exact = _word_for_word(known, items.where(F.size("item_words") > 0).join(totals.where("reading = 0"), "item_id", "left_anti"), window)
    if exact is not None:
        found = found.unionByName(exact.select("*", F.lit(1.0).alias("share"), F.lit(0).alias("exchanged"), F.lit(True).alias("exact")))
    exchanged = F.when(F.bool_or("exact"), 0).otherwise(F.max("exchanged"))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), exchanged.alias("exchanged"))


def drop_benchmark_copies(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5, least_words: int = 3
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without a doc_id stay.

    Items of fewer than `least_words` words don't count, as ordinary texts hold them, too. Rows that repeat a
    doc_id go or stay together.
    """
    long = benchmark.where(F.size(_words(F.coalesce("text", F.lit("")))) >= least_words)
    return without_documents(documents, find_benchmark_copies(documents, long, window, least_share).select("doc_id"))
