"""Model each channel's comment topics with latent Dirichlet allocation (LDA).

A single comment is too short to infer a topic from, so the comments of a video form one document.
Words are hashed into buckets rather than indexed in a vocabulary. This keeps the model size fixed
without dropping out-of-vocabulary words in any language.
"""

import math

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from viewledger.entities import VIDEO_COMMENTS
from viewledger.functions.text import words
from viewledger.operators.ranking import keep_first, top_n
from viewledger.plans.staging.tables import open_staging
from viewledger.sources.files import create_empty_df
from viewledger.sources.scratch import materialize

_TERMS_PER_TOPIC = 8
_TRAINING_PASSES = 20
_DOCUMENTS_PER_TASK = 50_000
_DOCUMENT_KEY = ["channel_id", "video_id"]
_RESULT_SCHEMA = (
    "channel_id string, rank_no int, topic_no int, topic_share double, top_terms string"
)


def comment_topics(
    spark: SparkSession,
    data_dir: str,
    num_topics: int = 10,
    per_channel: int = 3,
    max_doc_percent: int = 50,
    num_buckets: int = 1 << 15,
) -> DataFrame:
    """Fit `num_topics` topics to all comment text, and return each channel's top topics.

    `topic_share` is the share of the words in the channel's comments that a topic accounts for,
    and `top_terms` are the topic's most likely words. Every training pass covers all videos.

    A word in any language is a stop word if it also appears in over `max_doc_percent` percent of
    the other videos; 100 keeps all words. A channel whose comments contain only stop words has no
    rows. Increasing `num_buckets` reduces hash collisions but makes the model larger.
    """
    comments = open_staging(spark, data_dir).latest(VIDEO_COMMENTS)
    tokens = comments.select(
        *_DOCUMENT_KEY, explode(words("comment_text_display")).alias("word")
    )
    word_counts = materialize(tokens.groupBy(*_DOCUMENT_KEY, "word").count())
    document_count = word_counts.select(_DOCUMENT_KEY).distinct().count()
    is_stop_word = (col("count") - 1) * 100 > max_doc_percent * (document_count - 1)
    stop_words = materialize(word_counts.groupBy("word").count().filter(is_stop_word))
    # `HashingTF` hashes an integer term just as `hash` does, so each word's bucket is known here.
    term = F.hash("word")
    hash_columns = {"term": term, "bucket": pmod(F.hash(term), lit(num_buckets))}
    term_counts = materialize(
        word_counts.join(stop_words, "word", "left_anti").withColumns(hash_columns)
    )
    if term_counts.isEmpty():
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))

    vectorizer = HashingTF(
        numFeatures=num_buckets, inputCol="terms", outputCol="features"
    )
    vectors = materialize(
        vectorizer.transform(_build_documents(term_counts)).drop("terms")
    )
    # Inference is expensive relative to the vectors' size, so use at least one partition per core.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(document_count / _DOCUMENTS_PER_TASK))
    documents = vectors.repartition(
        num_partitions, *_DOCUMENT_KEY
    ).sortWithinPartitions(*_DOCUMENT_KEY)
    lda = LDA(
        k=num_topics,
        maxIter=_TRAINING_PASSES,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=1,
    )
    model = lda.fit(documents)

    topic_columns = posexplode(vector_to_array(col("topicDistribution"))).alias(
        "topic_no", "share"
    )
    document_topics = materialize(
        model.transform(documents).select(*_DOCUMENT_KEY, "word_count", topic_columns)
    )
    weighted_share = F.sum(col("share") * col("word_count")) / F.sum("word_count")
    channel_topics = document_topics.groupBy("channel_id", "topic_no").agg(
        weighted_share.alias("topic_share")
    )
    top_topics = top_n(
        channel_topics, ["channel_id"], [desc("topic_share"), "topic_no"], per_channel
    )
    labelled_topics = top_topics.join(
        broadcast(_label_topics(model, term_counts, document_topics)),
        "topic_no",
        "left",
    )
    return labelled_topics.select(
        "channel_id", "rank_no", "topic_no", "topic_share", "top_terms"
    )


def _build_documents(term_counts: DataFrame) -> DataFrame:
    """Build each video's bag of `terms`, with one distinct term per bucket, and its `word_count`.

    Term frequencies are log-scaled so that spam cannot dominate a topic, and the number of buckets
    bounds the document size of even the most commented video.
    """
    bucket_counts = term_counts.groupBy(*_DOCUMENT_KEY, "bucket").agg(
        F.min("term").alias("term"), F.sum("count").alias("count")
    )
    repeated_terms = array_repeat("term", ceil(log2(col("count") + 1)).cast("int"))
    return bucket_counts.groupBy(_DOCUMENT_KEY).agg(
        flatten(collect_list(repeated_terms)).alias("terms"),
        F.sum("count").alias("word_count"),
    )


def _label_topics(
    model: LDAModel, term_counts: DataFrame, document_topics: DataFrame
) -> DataFrame:
    """Label each topic with the highest-weighted word from each of its most likely hash buckets."""
    ranked_buckets = posexplode("termIndices").alias("place", "bucket")
    top_buckets = model.describeTopics(_TERMS_PER_TOPIC).select(
        col("topic").alias("topic_no"), ranked_buckets
    )
    word_weights = (
        term_counts.join(broadcast(top_buckets), "bucket")
        .join(document_topics, [*_DOCUMENT_KEY, "topic_no"])
        .groupBy("topic_no", "place", "word")
        .agg(F.round(F.sum(col("count") * col("share")), 6).alias("weight"))
    )
    top_words = keep_first(
        word_weights, ["topic_no", "place"], [desc("weight"), "word"]
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))
    return top_words.groupBy("topic_no").agg(
        array_join(sorted_words["word"], ", ").alias("top_terms")
    )
