"""Extract themes from reviews and measure their association with low ratings.

A theme is a cluster of words that co-occur within sentences. Spark builds a word co-occurrence graph, and
spectral clustering partitions it into themes. Unlike an iterative topic model, this makes a fixed number of
passes over the text and is deterministic.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import LOW_RATING_RANGE, RATING_RANGE
from carelake.functions.numbers import null_if_out_of_range, sum_where
from carelake.functions.text import split_sentences, words
from carelake.models.word_clusters import cluster_words
from carelake.operators.dedup import FINGERPRINT_COLUMNS, with_fingerprint
from carelake.operators.skew import broadcast_if_small
from carelake.plans.gold import open_star
from carelake.session import materialize

THEME_COUNT = 8
STOP_WORD_LANGUAGES = ("english", "spanish", "french", "german", "portuguese")
NO_THEME = 0

# Domain stop words: reviewers use these relationship and time terms for background rather than opinion.
INTRODUCTION_WORDS = """
    mother mom father dad parents grandmother grandma grandfather grandpa aunt uncle sister brother wife husband
    madre padre abuela abuelo tía tío hermana hermano esposa esposo
    moved lived lives living since ago last vive aquí
    spring summer autumn winter january february march april june july august september october november december
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()

_ALL_REVIEWS = -1
_COOCCURRENCE_WINDOW = 3
_LABEL_TERMS = 8


def tokenize_review_sentences(reviews: DataFrame) -> DataFrame:
    """Return one row per sentence with its content words (`terms`) and the review's fingerprint, community and rating.

    Every review produces at least one row, though `terms` may be empty.
    """
    sentences = with_fingerprint(reviews).select(
        *FINGERPRINT_COLUMNS,
        "community_id",
        null_if_out_of_range("rating", RATING_RANGE).alias("rating"),
        F.posexplode(split_sentences(F.coalesce("review_text", F.lit("")))).alias(
            "sentence", "text"
        ),
    )
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="terms",
        stopWords=stop_words + INTRODUCTION_WORDS,
        caseSensitive=True,
    )
    return remover.transform(sentences.withColumn("words", words("text"))).drop(
        "text", "words"
    )


def discover_themes(
    sentences: DataFrame, count: int = THEME_COUNT
) -> tuple[DataFrame, list[str]]:
    """Cluster terms from `tokenize_review_sentences` into at most `count` themes, numbered from 1 by descending size.

    Returns each `term` with its `topic` and `loyalty` (the fraction of its co-occurrences within that theme),
    plus a label for each theme listing its most representative terms.
    """
    edges = materialize(_count_cooccurrences(sentences))
    clusters = broadcast_if_small(materialize(cluster_words(edges, count)))
    clustered_edges = edges.join(clusters, "term").join(
        clusters.toDF("other", "other_cluster"), "other", "left"
    )
    term_stats = materialize(
        clustered_edges.groupBy("term", "cluster").agg(
            F.sum("weight").alias("degree"),
            sum_where(F.col("cluster") == F.col("other_cluster"), "weight").alias(
                "inside"
            ),
        )
    ).withColumn("loyalty", F.col("inside") / F.col("degree"))

    sizes = (
        term_stats.groupBy("cluster")
        .agg(F.sum("degree").alias("size"))
        .orderBy(F.desc("size"), "cluster")
    )
    cluster_order = [row.cluster for row in sizes.collect()]
    by_score = Window.partitionBy("cluster").orderBy(
        F.desc(F.col("inside") * F.col("loyalty") ** 4), "term"
    )
    top_terms = (
        term_stats.withColumn("rank", F.row_number().over(by_score))
        .filter(F.col("rank") <= _LABEL_TERMS)
        .collect()
    )
    top_terms.sort(key=lambda row: row.rank)
    labels = [
        ", ".join(row.term for row in top_terms if row.cluster == cluster)
        for cluster in cluster_order
    ]
    topic = F.array_position(
        F.lit(cluster_order).cast("array<int>"), F.col("cluster")
    ).cast("int")
    return term_stats.select("term", topic.alias("topic"), "loyalty"), labels


def _count_cooccurrences(sentences: DataFrame) -> DataFrame:
    """Count term co-occurrences within a sliding window, as symmetric (`term`, `other`, `weight`) edges."""
    offsets = range(1, _COOCCURRENCE_WINDOW + 1)
    pairs = F.transform(
        "terms",
        lambda term, i: F.array(
            *(F.struct(term, F.get("terms", i + n)) for n in offsets)
        ),
    )
    edges = sentences.select(F.inline(F.flatten(pairs)).alias("term", "other")).filter(
        F.col("term") != F.col("other")
    )
    counts = edges.groupBy(
        F.least("term", "other").alias("a"), F.greatest("term", "other").alias("b")
    ).count()
    return counts.selectExpr("stack(2, a, b, b, a) AS (term, other)", "count AS weight")


def summarize_theme_ratings(
    sentences: DataFrame, lexicon: DataFrame, labels: list[str]
) -> DataFrame:
    """Compute review counts and low-rating lift for each community and theme.

    Each sentence is assigned the theme with the highest total term weight. A review counts toward the themes of
    its sentences, or topic 0 if it has none. `excess_low_reviews` is the number of low ratings above the baseline
    rate across all `community_reviews`, and `concern_rank` ranks a community's themes by that excess.
    """
    review_cols = [*FINGERPRINT_COLUMNS, "community_id", "rating"]
    topic_weights = (
        sentences.select(
            *review_cols, "sentence", F.explode_outer("terms").alias("term")
        )
        .join(broadcast_if_small(lexicon), "term", "left")
        .repartition(*FINGERPRINT_COLUMNS)
        .groupBy(*review_cols, "sentence", "topic")
        .agg(F.sum("loyalty").alias("weight"))
    )
    topics_by_review = (
        topic_weights.groupBy(*review_cols, "sentence")
        .agg(F.max(F.struct("weight", "topic"))["topic"].alias("topic"))
        .groupBy(*review_cols)
        .agg(F.collect_set("topic").alias("topics"))
    )
    topics = F.when(F.size("topics") > 0, F.col("topics")).otherwise(F.lit([NO_THEME]))
    mentions = topics_by_review.withColumn(
        "topic", F.explode(F.array_append(topics, _ALL_REVIEWS))
    )
    totals = (
        mentions.groupBy("community_id", "topic")
        .agg(
            F.count("*").alias("reviews"),
            F.count("rating").alias("rated"),
            F.avg("rating").alias("avg_rating"),
            F.count_if(F.col("rating").between(*LOW_RATING_RANGE)).alias("low_reviews"),
        )
        .withColumn("low_share", F.try_divide("low_reviews", "rated"))
    )
    by_community = Window.partitionBy("community_id")
    baseline = F.max(
        F.when(F.col("topic") == _ALL_REVIEWS, F.struct("reviews", "low_share"))
    ).over(by_community)
    summary = (
        totals.withColumn("usual", baseline)
        .filter(F.col("topic") != _ALL_REVIEWS)
        .select(
            "community_id",
            "topic",
            F.get(F.lit(["(no theme)", *labels]), "topic").alias("top_terms"),
            "reviews",
            F.col("usual.reviews").alias("community_reviews"),
            "avg_rating",
            "low_reviews",
            "low_share",
            F.try_divide("low_share", "usual.low_share").alias("low_rating_lift"),
            (F.col("low_reviews") - F.col("rated") * F.col("usual.low_share")).alias(
                "excess_low_reviews"
            ),
        )
    )
    by_concern = by_community.orderBy(F.desc_nulls_last("excess_low_reviews"), "topic")
    return summary.withColumn("concern_rank", F.row_number().over(by_concern))


def review_topics(
    spark: SparkSession, data_dir: str, count: int = THEME_COUNT
) -> DataFrame:
    """Extract themes from review text and report their association with low ratings in each community."""
    sentences = materialize(
        tokenize_review_sentences(
            open_star(spark, data_dir).distinct_rows("fact_review")
        )
    )
    return summarize_theme_ratings(sentences, *discover_themes(sentences, count))
