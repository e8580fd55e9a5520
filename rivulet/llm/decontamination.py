"""Benchmark questions in a corpus, also with other numbers, names or units: template windows and slot consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
LEAST_COVERAGE = 0.3
#: The benchmark's windows are broadcast up to this size; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
WINDOW_ROW_BYTES = 64

NUMBER, NAME, UNIT = "0number", "0name", "0unit"
UNITS = ("mm|cm|m|km|inch|inches|feet|ft|yards?|miles?|mg|g|kg|grams?|pounds?|lbs?|ounces?|tons?|ml|l|liters?|litres?"
         "|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|degrees?|dollars?|cents?|euros?")


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation; they stand at the same places as in ``template_words``."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def template_words(text: Column) -> Column:
    """Words with typed placeholders: numbers, units after a number, and capitalised words inside a sentence."""
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},] )\p{Lu}[\p{L}\p{N}]*+", NAME)
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{N}++(?!\p{L})", NUMBER)
    text = F.regexp_replace(text, rf"(?<={NUMBER} )(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)
    return F.split(F.trim(text), " ")


def windows(texts: DataFrame, key: str, place: str, words: Column, window: int) -> DataFrame:
    """``(key, place, hash)`` of all runs of ``window`` words; none for texts with fewer ``words``."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    # The generator keeps the hashes from being computed anew for every window.
    hashed = texts.select(F.inline(F.array(F.struct(key, hashes.alias("hashes")))))
    last = F.size("hashes") - window + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice("hashes", at, window)))
    return hashed.where(last > 0).select(key, F.posexplode(runs).alias(place, "hash"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``(doc_id, item_id, coverage, reworded)``.

    Windows at one distance from their places in the item form a passage.  A
    passage counts if every value of a slot (number, name or unit) is replaced
    by the same value throughout.  A document contains an item if the passages
    that count have at least ``least_coverage`` of the item's template windows.
    ``reworded`` tells that those with the benchmark's own values do not reach
    that share by themselves.  Rows with one ``doc_id``
    count as one document.  An item of fewer than ``window`` words is only found
    word for word.  Rows without an id or a text are never found, nor are items
    without a word.  Repeated items count once.
    """
    items = (benchmark.where("item_id is not null and text is not null").groupBy("item_id")
             .agg(F.min("text").alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]")))
    plain, template = plain_words(F.col("text")), template_words(F.col("text"))
    n_words = F.size(plain)
    # Fewer than ``window`` numbers.
    short = [row["n"] for row in items.select(n_words.alias("n")).where(F.col("n") < window).distinct().collect()]
    places = windows(items, "item_id", "item_at", template, window)
    for n in short:
        places = places.union(windows(items.where(n_words == n), "item_id", "item_at", plain, n))
    places = (places
              .groupBy("item_id", "hash").agg(F.min("item_at").alias("item_at")))
    if places.count() * WINDOW_ROW_BYTES <= BROADCAST_BYTES:
        places = F.broadcast(places)
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    found_windows = windows(texts, "doc_id", "doc_at", template, window)
    for n in short:
        found_windows = found_windows.union(windows(texts, "doc_id", "doc_at", plain, n))
    hits = (found_windows
            .join(places, "hash")
            .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
            .agg(F.min("item_at").alias("first"), F.max("item_at").alias("last"), F.collect_set("item_at").alias("found"))
            .groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("shift", "first", "last", "found")).alias("passages")))
    sizes = places.groupBy("item_id").agg(F.count("*").alias("windows"))
    slots = F.filter(F.transform(template, lambda word, at: F.when(word.isin(NUMBER, NAME, UNIT) & (n_words >= window), at)),
                     F.isnotnull)
    words = items.select("item_id", plain_words(F.col("text")).alias("item_words"), slots.alias("slots")).join(sizes, "item_id")

    def share(passages: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(passages["found"]))) / F.col("windows")

    found = hits.join(words, "item_id").where(share(F.col("passages")) >= least_coverage)
    known = texts.join(found, "doc_id").select(F.inline(F.array(F.struct(
        *found.columns, plain_words(F.col("text")).alias("doc_words")))))

    def with_values(passage: Column) -> Column:
        """The passage's windows, and the pair of values that each of its slots has here and there."""
        inside = F.filter("slots", lambda at: (at >= passage["first"]) & (at < passage["last"] + window))
        pairs = F.transform(inside, lambda at: F.struct(F.get("item_words", at).alias("item"),
                                                        F.get("doc_words", at + passage["shift"]).alias("doc")))
        return F.struct(passage["found"].alias("found"), F.array_distinct(pairs).alias("pairs"))

    # The generators keep words and pairs from being computed anew for every use.
    checked = known.select(F.inline(F.array(F.struct(
        "doc_id", "item_id", "windows", F.transform("passages", with_values).alias("passages")))))
    consistent = F.filter("passages", lambda x: F.size(x["pairs"]) == F.size(F.array_distinct(x["pairs"]["item"])))
    unchanged = F.filter("passages", lambda x: F.forall(x["pairs"], lambda pair: pair["item"].eqNullSafe(pair["doc"])))
    return (checked.select("doc_id", "item_id", share(consistent).alias("coverage"),
                           (share(unchanged) < least_coverage).alias("reworded"))
            .where(F.col("coverage") >= least_coverage)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.min("reworded").alias("reworded")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; rows without an id stay."""
    return documents.join(find_contamination(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all ``documents``."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
