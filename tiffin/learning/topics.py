"""Topic extraction and aspect-based sentiment analysis for reviews.

A *subject* is a word treated as a noun because it often follows an article or an opinion word, or precedes
a linking verb such as "was". Subjects are grouped into topics by label propagation. Common topics start
from a few seed words and propagate to adjacent subjects ("lentil soup", "lentil pilaf") and to likely
misspellings. Subjects that remain unassigned seed new topics.

Each mention takes the sentiment of its clause, so a review can be positive on food and negative on delivery.
The vocabulary stays in tables and is never collected to the driver, whatever its size.
"""

from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    signum,
    size,
    split,
    stack,
    struct,
    transform,
    when,
)

from tiffin.functions.nulls import all_not_null
from tiffin.operators.keys import lookup, union_by_name
from tiffin.operators.reviews import valid_rating
from tiffin.operators.sentiment import NEGATIVE, POSITIVE, make_lexicon_labeller
from tiffin.storage.lakehouse import Lakehouse
from tiffin.storage.scratch import ScratchTables
from tiffin.storage.tables import GOLD, Table

REVIEW_TOPICS = Table(GOLD, "review_topics")
SENTIMENT_BY_TOPIC = Table(GOLD, "sentiment_by_topic")

# Topics common to most restaurants, mapped to their seed words.
SEED_WORDS = {
    "food": "food meal dish portion taste sauce soup salad dessert cake tart",
    "drinks": "drink drinks tea coffee juice wine beer",
    "service": "service staff waiter waitress",
    "delivery": "delivery courier rider",
    "packaging": "packaging bag box",
    "place": "place room table atmosphere",
    "price": "price value bill refund",
}
# Fallback topic for a review that contains words but mentions no subject.
GENERAL_TOPIC = "general"

_CLAUSE_DELIMITER = r"(?i)[.,;:!?…\n]+|\bbut\b"
_ARTICLES = ("the", "a", "an", "our", "my", "their")
_LINKING_VERBS = ("is", "are", "was", "were")
# Words that appear in noun positions and are excluded in addition to Spark's default stop words.
_SUBJECT_STOPWORDS = (
    "anything",
    "every",
    "everything",
    "first",
    "last",
    "next",
    "nothing",
    "something",
    "whole",
)
_NOUN_SHARE = 0.2


def summarise_topics(
    lake: Lakehouse,
    reviews: DataFrame,
    lexicon: DataFrame,
    seeds: Mapping[str, str] = SEED_WORDS,
    min_clauses: int = 3,
) -> DataFrame:
    """Write the word-to-topic mapping, then write and return the sentiment per restaurant and topic.

    Includes every review with at least one word, even if it has no restaurant. A subject can seed a
    new topic once at least ``min_clauses`` clauses use it as a noun.
    """
    clauses = reviews.select(
        "review_id",
        "restaurant_id",
        "rating",
        explode(split("review_text", _CLAUSE_DELIMITER)).alias("review_text"),
    )
    words = regexp_extract_all(lower("review_text"), lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    with ScratchTables() as scratch:
        clauses = (
            make_lexicon_labeller(lexicon)(clauses)
            .withColumn("words", words)
            .drop("review_text")
        )
        clauses = scratch.keep(clauses).filter(size("words") > 0)
        topics = lake.replace(
            REVIEW_TOPICS,
            _discover_topics(clauses, lexicon, seeds, min_clauses, scratch),
        )
        return lake.replace(
            SENTIMENT_BY_TOPIC, _aggregate_sentiment_by_topic(clauses, topics)
        )


def _discover_topics(
    clauses: DataFrame,
    lexicon: DataFrame,
    seeds: Mapping[str, str],
    min_clauses: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the mapping from ``word`` to ``topic``, omitting unassigned words."""
    padding = array(lit(""))
    bigrams = arrays_zip(
        concat(padding, "words").alias("before"), concat("words", padding).alias("word")
    )
    bigram_counts = scratch.keep(
        clauses.select(inline(bigrams)).groupBy("before", "word").count()
    )
    subjects = scratch.keep(_extract_subjects(bigram_counts, lexicon))
    edges = scratch.keep(_build_subject_edges(bigram_counts, subjects))

    seed_rows = [
        (word, topic) for topic, words in seeds.items() for word in words.split()
    ]
    topics = _propagate_topics(
        clauses.sparkSession.createDataFrame(seed_rows, "word STRING, topic STRING"),
        edges,
        scratch,
    )

    # An unassigned subject seeds a new topic if it is more frequent than all its neighbours (ties break alphabetically).
    dominated = edges.filter(
        "other_uses > uses OR (other_uses = uses AND other < word)"
    )
    excluded = union_by_name([topics, dominated]).select("word")
    new_seeds = subjects.filter(col("uses") >= min_clauses).join(
        excluded, "word", "left_anti"
    )
    return _propagate_topics(
        union_by_name([topics, new_seeds.select("word", col("word").alias("topic"))]),
        edges,
        scratch,
    )


def _extract_subjects(bigram_counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the words identified as nouns, with their number of ``uses`` in a noun position."""
    opinion_words = lexicon.select(col("term").alias("before"), "weight")
    has_modifier = col("before").isin(*_ARTICLES) | all_not_null("weight")
    after_modifier = lookup(bigram_counts, opinion_words, ["before"]).select(
        "word", "count", when(has_modifier, col("count")).alias("led")
    )
    before_verb = bigram_counts.filter(col("word").isin(*_LINKING_VERBS)).selectExpr(
        "before AS word", "count AS described"
    )
    noun_count = greatest(F.sum("led"), F.sum("described"))
    word_counts = (
        union_by_name([after_modifier, before_verb])
        .groupBy("word")
        .agg(noun_count.alias("uses"), F.sum("count").alias("all"))
    )
    is_stop_word = col("word").isin(
        "", *_SUBJECT_STOPWORDS, *StopWordsRemover.loadDefaultStopWords("english")
    )
    nouns = word_counts.filter(
        (col("uses") >= _NOUN_SHARE * col("all")) & ~is_stop_word
    ).drop("all")
    return nouns.join(lexicon, col("word") == col("term"), "left_anti")


def _build_subject_edges(bigram_counts: DataFrame, subjects: DataFrame) -> DataFrame:
    """Build edges, weighted by ``count``, from each subject to each ``other`` subject whose topic it may inherit."""
    both_directions = stack(lit(2), "before", "word", "word", "before").alias(
        "one", "other"
    )
    cooccurrences = bigram_counts.select(both_directions, "count").withColumnRenamed(
        "one", "word"
    )

    # Symmetric delete matching: spellings one edit apart match after deleting at most one letter from each.
    variant = explode(_deletion_variants("word"))
    spellings = subjects.filter(length("word").between(3, 30)).withColumn(
        "rest", variant
    )
    canonical = spellings.groupBy("rest").agg(
        F.max(struct("uses", "word")).alias("usual")
    )
    typos = lookup(spellings, canonical, ["rest"]).filter(
        col("usual.uses") >= 10 * col("uses")
    )
    typos = typos.select(
        "word", col("usual.word").alias("other"), col("usual.uses").alias("count")
    )

    edges = lookup(union_by_name([cooccurrences, typos]), subjects, ["word"], "inner")
    edges = lookup(edges, subjects.toDF("other", "other_uses"), ["other"], "inner")
    # Prune weak edges so that a word does not inherit a topic from a rare co-occurrence.
    return edges.filter(col("count") * 50 >= col("uses"))


def _deletion_variants(word: str) -> Column:
    """Return an array of the word itself and all its single-character deletions."""
    return transform(
        sequence(lit(1), length(word) + 1), lambda pos: overlay(word, lit(""), pos, 1)
    )


def _propagate_topics(
    topics: DataFrame, edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Propagate topics breadth-first to unassigned words by weighted vote, until no new word is reached."""
    frontiers = [scratch.keep(topics)]
    while not frontiers[-1].isEmpty():
        candidates = lookup(
            edges, frontiers[-1].toDF("other", "topic"), ["other"], "inner"
        )
        votes = candidates.groupBy("word", "topic").agg(F.sum("count").alias("votes"))
        assignments = votes.groupBy("word").agg(
            F.max(struct("votes", "topic"))["topic"].alias("topic")
        )
        frontiers.append(
            scratch.keep(
                assignments.join(union_by_name(frontiers), "word", "left_anti")
            )
        )
    return union_by_name(frontiers)


def _aggregate_sentiment_by_topic(clauses: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate review counts by sentiment, net sentiment and average rating per restaurant and topic."""
    review_cols = ("restaurant_id", "review_id", "rating")
    words = clauses.select(
        *review_cols,
        "sentiment",
        posexplode(array_distinct("words")).alias("place", "word")
    )
    polarity = (
        when(col("sentiment") == POSITIVE, 1)
        .when(col("sentiment") == NEGATIVE, -1)
        .otherwise(0)
    )
    # Keep each clause's first word even if it has no topic, as a fallback for reviews that mention no subject.
    mentions = lookup(words, topics, ["word"]).filter(
        all_not_null("topic") | (col("place") == 0)
    )
    sentiments = mentions.groupBy(*review_cols, "topic").agg(
        signum(F.sum(polarity)).alias("tone")
    )
    sentiments = sentiments.withColumn(
        "subjects", count("topic").over(Window.partitionBy("review_id"))
    )
    return (
        sentiments.filter(all_not_null("topic") | (col("subjects") == 0))
        .groupBy("restaurant_id", coalesce("topic", lit(GENERAL_TOPIC)).alias("topic"))
        .agg(
            count("*").alias("review_count"),
            count_if(col("tone") > 0).alias("positive_count"),
            count_if(col("tone") == 0).alias("neutral_count"),
            count_if(col("tone") < 0).alias("negative_count"),
            avg("tone").alias("net_sentiment"),
            avg(valid_rating()).alias("avg_rating"),
        )
    )
