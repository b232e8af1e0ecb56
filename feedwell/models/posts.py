"""Hashtag suggestions and unsupervised topic modeling for posts."""

import math

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, VectorSlicer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    unwrap_udt,
)

from feedwell.functions.text import distinct_tags
from feedwell.models import affinity
from feedwell.models.lda import TopicModel
from feedwell.operators.frames import with_columns_computed_once
from feedwell.operators.ranking import top_k, top_k_per_group
from feedwell.operators.skew import lookup_join, skew_join
from feedwell.session import checkpoint, run_with_metrics, spill

_WORDS_PER_TOPIC = 5
_POSTS_PER_FILE = 500_000


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, excluding hashtags."""
    without_hashtags = regexp_replace(lower(text), r"(?U)#\S*", " ")
    return regexp_extract_all(without_hashtags, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _tokenize_posts(posts: DataFrame) -> DataFrame:
    word = explode(array_distinct(words(col("text"))))
    return checkpoint(posts.select(col("post_id").alias("owner"), word.alias("item")))


def _top_tags(tags: DataFrame, keys: list[str], k: int, output_col: str) -> DataFrame:
    """Return a ranked array of the ``k`` most frequent tags per key."""
    tag_counts = tags.groupBy(*keys, "tag").count()
    order_by = [desc("count"), "tag"]
    top_tags = (
        top_k_per_group(tag_counts, keys, order_by, k)
        if keys
        else top_k(tag_counts, order_by, k)
    )
    ranked = sort_array(collect_list(struct("position", "tag")))["tag"]
    return top_tags.groupBy(*keys).agg(ranked.alias(output_col))


def suggest_hashtags(examples: DataFrame, posts: DataFrame, k: int = 3) -> DataFrame:
    """Suggest the top ``k`` hashtags for each post, learned from ``examples``, in rank order.

    Each word is labeled with the tag it co-occurs with most, and each post is labeled by a weighted
    vote of its words. Suggestions are the most frequent tags among examples with that label,
    falling back to the most frequent tags overall. Only the text of ``posts`` is used to predict.
    """
    tag = explode(distinct_tags(col("hashtags")))
    tags = checkpoint(examples.select(col("post_id").alias("owner"), tag.alias("tag")))
    example_words = _tokenize_posts(examples.where(size("hashtags") > 0))
    word_labels = checkpoint(
        affinity.infer_item_labels(example_words, tags.toDF("owner", "label"))
    )

    labeled_tags = tags.join(
        affinity.infer_owner_labels(example_words, word_labels), "owner"
    )
    tags_by_label = _top_tags(labeled_tags, ["label"], k, "theme_tags")
    fallback_tags = _top_tags(tags, [], k, "tags").scalar()

    post_labels = checkpoint(
        affinity.infer_owner_labels(_tokenize_posts(posts), word_labels)
    )
    suggestions = skew_join(post_labels, tags_by_label, ["label"]).withColumnRenamed(
        "owner", "post_id"
    )
    tags_by_post = (
        posts.select("post_id")
        .join(suggestions, "post_id", "left")
        .select(
            "post_id",
            array_union(coalesce("theme_tags", array()), fallback_tags).alias("tags"),
        )
    )
    exploded_tags = posexplode(F.slice("tags", 1, k)).alias("position", "tag")
    return tags_by_post.select("post_id", exploded_tags).withColumn(
        "position", col("position") + 1
    )


def _with_weighted_features(
    documents: DataFrame, topics: int, num_buckets: int
) -> DataFrame:
    """Add hashed word ``features``, down-weighting words too frequent to belong to one topic.

    Empty hash buckets are dropped, since their prior would dominate a small corpus.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=num_buckets, binary=True
    )
    hashed = hashing_tf.transform(documents)
    idf_model = IDF(inputCol="hashed").fit(hashed)
    doc_frequencies = np.exp(-idf_model.idf.toArray())
    nonempty_buckets = np.flatnonzero(
        doc_frequencies > 1.5 / (idf_model.numDocs + 1)
    ).tolist()
    weights = 1 / (1 + (doc_frequencies * topics / 2) ** 2)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="weighed"
    )
    slicer = VectorSlicer(
        indices=nonempty_buckets, inputCol="weighed", outputCol="features"
    )
    return slicer.transform(scaler.transform(hashed))


def _write_balanced_vectors(vectors: DataFrame, num_posts: int) -> DataFrame:
    """Write posts with their ``slots`` and ``weights``, repartitioned evenly across all cores."""
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(num_posts / (num_cores * _POSTS_PER_FILE))
    sparse_vector = unwrap_udt("features")
    vector_cols = sparse_vector["indices"].alias("slots"), sparse_vector[
        "values"
    ].alias("weights")
    return spill(
        vectors.select("post_id", "words", *vector_cols).repartition(num_partitions)
    )


def _initialize_topics(vectors: DataFrame, topics: int, seed: int) -> TopicModel:
    """Initialize topics with Spark's LDA, which needs one row to determine the vocabulary size."""
    untrained = LDA(k=topics, seed=seed, maxIter=0).fit(vectors.limit(1))
    return TopicModel(untrained.topicsMatrix().toArray().T)


def _top_topic_words(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words, ranked by frequency and exclusivity to the topic."""
    topic_words = assignments.select("topic", explode("words").alias("word"))
    topic_words = topic_words.groupBy("topic", "word").count()
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = topic_words.withColumn("merit", col("count") * exclusivity * exclusivity)
    top_words = top_k_per_group(
        scored, ["topic"], [desc("merit"), "word"], _WORDS_PER_TOPIC
    )
    ranked = sort_array(collect_list(struct("position", "word")))["word"]
    return top_words.groupBy("topic").agg(array_join(ranked, " ").alias("topic_words"))


def discover_topics(
    posts: DataFrame,
    topics: int = 12,
    num_buckets: int = 1 << 14,
    passes: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return each post's dominant LDA ``topic``, along with that topic's top words.

    Training runs ``passes`` iterations over all posts and words, hashed into ``num_buckets``.
    ``confidence`` is the topic's proportion in the post. ``topic``, ``confidence`` and
    ``topic_words`` are null for posts with no words.
    """
    distinct_words = array_distinct(words(coalesce("text", lit("")))).alias("words")
    has_words = size("words") > 0
    documents, metrics = run_with_metrics(
        checkpoint, posts.select("post_id", distinct_words), worded=count_if(has_words)
    )
    if not metrics["worded"]:
        result_schema = "struct<topic: int, confidence: double, topic_words: string>"
        return documents.withColumn("fit", lit(None).cast(result_schema)).select(
            "post_id", "fit.*"
        )

    vectors = _with_weighted_features(documents, topics, num_buckets)
    corpus = _write_balanced_vectors(vectors, metrics["worded"])
    model = _initialize_topics(vectors, topics, seed)
    for _ in range(passes):
        model = model.refitted(corpus)
    distributions = with_columns_computed_once(corpus, mix=model.mix(corpus))
    confidence = nullif(array_max("mix"), lit(0.0)).alias("confidence")
    topic = array_position("mix", confidence).cast("int").alias("topic")
    assignments = checkpoint(
        distributions.select("post_id", "words", topic, confidence)
    )
    with_topic_words = lookup_join(
        assignments, _top_topic_words(assignments), topics, ["topic"], "left"
    )
    return with_topic_words.select("post_id", "topic", "confidence", "topic_words")
