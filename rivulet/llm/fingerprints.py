"""Document fingerprints by consistent weighted sampling: they agree as often as the weighted words overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLES = 32


def _uniform(bits: Column) -> Column:
    """32 bits as a number strictly between 0 and 1."""
    return (bits.bitwiseAND(0xFFFFFFFF) + 0.5) * F.lit(2.0 ** -32)


def weighted_samples(terms: DataFrame, keys: list[str], weights: list[str], samples: int = SAMPLES) -> DataFrame:
    """Signatures of weighted term sets, one array of ``samples`` numbers per column in ``weights``.

    ``terms`` has one row per key and ``term`` (a 64-bit hash).  Each sample
    draws two gamma variables and a shift per term, the same wherever the term
    occurs, and keeps the term that comes first at its weight.  Two signatures
    agree in a sample with the probability of the generalised Jaccard
    similarity, sum of smaller weights / sum of larger weights.  A weight of 0
    leaves its term out; a key without any positive weight gets an empty array.
    """
    drawn = terms.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
    for name in ("a", "b", "c"):
        drawn = drawn.withColumn(f"_{name}", F.xxhash64("term", "sample", F.lit(name)))
    high = lambda name: _uniform(F.shiftrightunsigned(name, 32))
    low = lambda name: _uniform(F.col(name))
    # The sum of two exponential variables has a gamma distribution of shape 2.
    drawn = drawn.select(*keys, "sample", "term", *weights, (-F.log(high("_a") * low("_a"))).alias("_r"),
                         F.log(-F.log(high("_b") * low("_b"))).alias("_log_c"), low("_c").alias("_shift"))
    firsts = []
    for name in weights:
        step = F.floor(F.log(F.col(name).cast("double")) / F.col("_r") + F.col("_shift"))
        rank = F.when(F.col(name) > 0, F.col("_log_c") - F.col("_r") * (step - F.col("_shift") + 1))
        firsts.append(F.min_by(F.xxhash64("term", step), rank).alias(name))
    picked = drawn.groupBy(*keys, "sample").agg(*firsts)
    in_order = [F.array_sort(F.collect_list(F.when(F.col(name).isNotNull(), F.struct("sample", name))))
                .getField(name).alias(name) for name in weights]
    return picked.groupBy(*keys).agg(*in_order)


def likeness(one: Column, other: Column) -> Column:
    """Share of places where two signatures agree; two empty ones are alike, an empty and a filled one are not."""
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda x: x))
    return F.when((F.size(one) == 0) | (F.size(other) == 0), (F.size(one) == F.size(other)).cast("double")).otherwise(
        same / F.size(one))


def as_text(signature: Column) -> Column:
    """A signature as eight hexadecimal digits per sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next_text(documents: DataFrame) -> DataFrame:
    """``(block, place, doc_id, text, next_text)``: each document with the text of the next by ascending ``doc_id``.

    The last is followed by the first.  Ids are cut into blocks of about equal
    size, and each block also gets the first document of the following one as a
    guest, whose own ``next_text`` is null.  A null text is empty.  Rows without an id come before
    the others; rows with one id are ordered by text.  If no row has an id, the
    last text of all is followed by none.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)])).first()[0] or []
    cuts = F.array(*[F.lit(cut) for cut in sorted(set(cuts))]) if cuts else F.array().cast("array<long>")
    block = F.size(F.filter(cuts, lambda cut: cut <= F.col("doc_id")))
    # One row per block, whatever the number of documents.
    firsts = sorted(tuple(row) for row in documents.where("doc_id is not null").groupBy(block.alias("block"))
                    .agg(F.min("doc_id")).collect())
    hosts = [(first, firsts[at - 1][0]) for at, (_, first) in enumerate(firsts)]
    if firsts and firsts[0][0]:  # Rows without an id are in block 0, maybe alone.
        hosts.append((firsts[0][1], 0))
    guests = rows.join(F.broadcast(spark.createDataFrame(hosts, "doc_id long, block int")), "doc_id")
    both = (rows.withColumn("block", block).withColumn("guest", F.lit(False))
            .unionByName(guests.withColumn("guest", F.lit(True))))
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    return both.select("block", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
                       F.lead("text").over(order).alias("next_text"))


def fingerprints_with_edits(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of all texts and of edited copies whose last quarter comes from the next document.

    ``near_edited`` and ``near_next`` estimate how alike a text is to its
    edited copy and to the next text, from fingerprints alone.  Words are
    weighted by their number; a text without words has an empty fingerprint.
    """
    length = F.char_length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - cut),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    rows = with_next_text(documents).withColumn("edited", edited)
    versions = F.array(F.struct(F.lit(1).alias("own"), F.col("text").alias("words")),
                       F.struct(F.lit(0).alias("own"), F.col("edited").alias("words")))
    rows = rows.select("block", "place", "doc_id", "guest", length.alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), F.inline(versions))
    # An empty word stands in every text, so that no text goes missing; its weight is 0.
    words = rows.select("block", "place", "own", F.explode(F.split(F.concat(F.lit(" "), F.lower("words")), r"\s+"))
                        .alias("word"))
    counted = F.when(F.col("word") != "", 1).otherwise(0)
    terms = (words.groupBy("block", "place", F.xxhash64("word").alias("term"))
             .agg(F.sum(counted * F.col("own")).alias("fingerprint"),
                  F.sum(counted * (1 - F.col("own"))).alias("edited_fingerprint")))
    signatures = weighted_samples(terms, ["block", "place"], ["fingerprint", "edited_fingerprint"], samples)
    joined = rows.where("own = 1").drop("own", "words").join(signatures, ["block", "place"])
    joined = joined.withColumn("next", F.lead("fingerprint").over(Window.partitionBy("block").orderBy("place")))
    return joined.where(~F.col("guest")).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("next")), F.lit(0.0)).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprints_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
