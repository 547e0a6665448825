"""Licence notices in texts by diagonal voting.

Every run of three words of every text is joined, by its hash, to the places
where known licence texts have it.  Matches of one copy of a licence lie on one
diagonal, the difference of the two places; a word more or less moves the rest
to a neighbouring one.  Votes are counted by diagonal, neighbours are merged,
and a span counts if it has enough of the licence's words.  Notices of related
licences share most of their words, so of those that start together only the
best match counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfold.llm.license_texts import PHRASES, TEXTS
from snapfold.llm.text import words_of
from snapfold.operators.joins import broadcast_if_bounded

GRAM = 3
#: Diagonals this near to the next belong to one copy.
NEIGHBOURS = 6
#: Share of a licence text's three-word runs that a copy must have.
COVERAGE = 0.6

_PLACES = "array<struct<label:string,phrase:boolean,first_word:int,last_word:int,score:double>>"


def _grams(words: Column) -> Column:
    """(at, gram): the hash of each run of GRAM words with its place, from 0."""
    # the outer lambda keeps the words from being worked out for every place
    bound = F.transform(
        F.array(words),
        lambda ws: F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - (GRAM - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, GRAM)]),
        ),
    )
    return F.element_at(bound, 1)


def license_grams(spark: SparkSession) -> DataFrame:
    """Each run of words of the known licence texts with its place in the text."""
    rows = [(label, True, text) for label, text in PHRASES.items()] + [(label, False, text) for label, text in TEXTS]
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, label string, phrase boolean, text string")
    grams = texts.withColumn("grams", _grams(words_of(F.col("text"))))
    return grams.select("id", "label", "phrase", F.size("grams").alias("all"), F.posexplode("grams").alias("place", "gram"))


def find_licenses(spark: SparkSession, docs: DataFrame, carry: list[str] | None = None, name: str = "licenses") -> DataFrame:
    """Find licence notices in every text of ``docs``.

    Returns the columns in ``carry`` (by default all; one called ``name`` is
    replaced) and struct column ``name``: n_words, and places, an array of
    (label, phrase, first_word, last_word, score) with words counted from 0 and
    the score the share of the licence's runs that were found.  Of notices that
    start within NEIGHBOURS words of each other, those with the highest score
    are listed; phrases always are.  A null text has no words, and repeated rows
    get equal results.  Long texts are spread over tasks by their runs of words.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != name]
    key = F.xxhash64("doc_id", "text")  # rows that share it are equal, and so are their places
    grams = docs.select(key.alias("_key"), F.posexplode(_grams(words_of(F.col("text")))).alias("at", "gram"))
    votes = (
        grams.join(F.broadcast(license_grams(spark)), "gram")
        .groupBy("_key", "id", "label", "phrase", "all", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    order = Window.partitionBy("_key", "id", "label", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("phrase"), 0).otherwise(NEIGHBOURS)
    copies = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("new").over(order))
        .groupBy("_key", "id", "label", "phrase", "all", "copy")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + GRAM - 1).alias("last_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        )
        .withColumn("score", F.col("found") / F.col("all"))
        .where(F.col("score") >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE))
    )
    together = Window.partitionBy("_key").orderBy("first_word").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    best = F.max(F.when(~F.col("phrase"), F.col("score"))).over(together)
    copies = copies.withColumn("best", best).where("phrase OR score = best")
    place = F.struct("label", "phrase", "first_word", "last_word", "score")
    places = copies.groupBy("_key").agg(F.array_sort(F.collect_list(place)).alias("_places"))
    doc = F.struct(*[F.col(f"`{c}`") for c in carry])
    sized = docs.select(doc.alias("doc"), key.alias("_key"), F.size(words_of(F.col("text"))).alias("_n"))
    found = F.struct(F.col("_n").alias("n_words"), F.coalesce("_places", F.array().cast(_PLACES)).alias("places"))
    joined = sized.join(broadcast_if_bounded(places), "_key", "left")
    return joined.select("doc.*", found.alias(name))
