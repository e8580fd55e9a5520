"""Secrets in texts: token-like strings and values of credential words, sorted into real findings and false alarms by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 characters or more, one digit at least, not part of a longer run.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,64}[0-9])[A-Za-z0-9+/_=-]{16,}+"
CONTEXT_CHARS = 48
#: Words that announce a credential, and words that announce a checksum or an identifier.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|apikey|api_key|access_key|auth|authorization|bearer|credential|private_key"
CHECKSUM_WORDS = "commit|sha|sha1|sha256|md5|etag|checksum|digest|hash|revision|uuid|guid|build|version|integrity|order|isbn"
#: A credential word and an assignment; what follows them may have any length and any characters.
ASSIGNMENT = rf"(?i:{CREDENTIAL_WORDS})['\"`]?+\s*+(?:=>|:=|==?+|:)\s*+(?:(?i:bearer|basic)\s++)?['\"`]?+"
#: All up to the closing quote, or up to the next space without punctuation at the end.
ASSIGNED = ASSIGNMENT + r"(?:(?<=['\"`])[^'\"`\r\n]++(?=['\"`])|(?!['\"`])\S*[^\s'\"`,;.:)\]}>])"
#: A word belongs to the dictionary if it occurs so often in the corpus.
LEAST_WORD_COUNT = 20
FEATURES = ["length", "transitions", "distinct_share", "digit_share", "dictionary_share", "in_path", "quoted", "assigned",
            "credential_before", "checksum_before", "words_around"]
TREES, DEPTH = 20, 6
FINDINGS = "doc_id long, value_sha256 string, found_at long, length int, score double"


def candidates(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, value, before, after, found_at)``: each string that may be a secret, once per ``keys``.

    These are token-like strings, and whatever is assigned to a credential
    word.  ``found_at`` counts characters from 0 to the first assignment of the
    string, or to its first occurrence if it is never assigned.
    """
    marks = F.array_union(*[F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for pattern in (TOKEN, ASSIGNED)])
    found = (texts.where(F.col("text").isNotNull()).select(*keys, "text", F.explode(marks).alias("mark"))
             .withColumn("value", F.regexp_replace("mark", rf"(?s)^.*?{ASSIGNMENT}(?=.)", ""))
             .withColumn("at", F.expr("locate(mark, text) + length(mark) - length(value)")))
    at = F.col("at")
    start = F.greatest(at - CONTEXT_CHARS, F.lit(1))
    place = F.struct((F.col("mark") == F.col("value")).alias("unassigned"), (at - 1).cast("long").alias("found_at"),
                     F.substring("text", start, at - start).alias("before"),
                     F.substring(F.col("text"), at + F.length("value"), F.lit(CONTEXT_CHARS)).alias("after"))
    return (found.groupBy(*keys, "value").agg(F.min(place).alias("place"))
            .select(*keys, "value", "place.before", "place.after", "place.found_at"))


def dictionary(texts: DataFrame, least_count: int = LEAST_WORD_COUNT) -> DataFrame:
    """``(word)``: lower-case words of 4 to 12 letters that occur at least ``least_count`` times in ``texts``."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z0-9])[a-z]{4,12}(?![a-z0-9])"),
                                                        F.lit(0))).alias("word"))
    return words.groupBy("word").count().where(F.col("count") >= least_count).select("word")


def _flag(column: Column, pattern: str) -> Column:
    return column.rlike(pattern).cast("double")


def with_features(found: DataFrame, words: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES``: shape of the string, share of dictionary words in it, path and neighbours."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    length = F.length(value).cast("double")
    runs = F.explode(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{4,12}"), F.lit(0)))
    covered = (found.select(*keys, "value", runs.alias("word")).join(words, "word")
               .groupBy(*keys, "value").agg(F.sum(F.length("word")).alias("covered")))
    # One character is left of each run of small letters, capitals, digits or signs.
    shape = F.regexp_replace(value, "(?<=[a-z])[a-z]+|(?<=[A-Z])[A-Z]+|(?<=[0-9])[0-9]+", "")
    joined = found.join(covered, [*keys, "value"], "left")
    last_word = r"(?i)(?:^|[^a-z])(?:%s)['\"]?\s*(?:[:=]{1,2}|=>|\s)\s*['\"`]?$"
    return joined.withColumns({
        "length": length,
        "transitions": F.length(shape) / length,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / length,
        "digit_share": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "dictionary_share": F.coalesce(F.col("covered"), F.lit(0)) / length,
        "in_path": F.greatest(_flag(before, r"[/\\.]$|://\S*$"), _flag(after, r"^[/\\]|^\.[a-z]{2,4}\b"),
                              _flag(value, r"/.*/")),
        "quoted": _flag(before, r"['\"`]$"),
        "assigned": _flag(before, r"[:=]\s*['\"`]?$"),
        "credential_before": _flag(before, last_word % CREDENTIAL_WORDS),
        "checksum_before": _flag(before, last_word % CHECKSUM_WORDS),
        "words_around": F.size(F.regexp_extract_all(F.concat(before, F.lit(" "), after), F.lit(r"\p{L}{3,}"), F.lit(0)))
                         .cast("double"),
    }).drop("covered")


def train(labelled: DataFrame, words: DataFrame) -> PipelineModel:
    """Fit the forest on ``labelled(finding, text, value, label)``, findings judged by people: 1 secret, 0 false alarm."""
    rows = with_features(candidates(labelled.where("label in (0, 1)"), ["finding"]), words, ["finding"])
    rows = rows.join(labelled.select("finding", "value", F.col("label").cast("double").alias("label")), ["finding", "value"])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, labelCol="label")
    # A copy leaves the training summary behind. It holds the session, which cannot go to tasks once it has observed a query.
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows).copy()


def find_secrets(documents: DataFrame, labelled: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``(doc_id, value_sha256, found_at, length, score)`` of the strings that the forest takes for secrets.

    Secrets are given by their SHA-256, so that the result gives none away.
    Rows with one ``doc_id`` report a string once.  Null
    and empty texts have no findings; rows without an id are searched too.
    Unless ``labelled`` has both secrets and false alarms, nothing is reported.
    """
    if labelled.where("label in (0, 1)").select("label").distinct().count() < 2:
        return documents.sparkSession.createDataFrame([], FINDINGS)
    words = dictionary(documents)
    found = candidates(documents, ["doc_id"])
    scored = train(labelled, words).transform(with_features(found, words, ["doc_id"]))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least_score)
            .select("doc_id", F.sha2("value", 256).alias("value_sha256"), "found_at",
                    F.col("length").cast("int").alias("length"), "score"))
