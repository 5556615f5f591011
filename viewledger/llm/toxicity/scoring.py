"""Train the toxicity model on a bounded sample and use it to score entire corpora."""

from collections import Counter
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from viewledger.llm.batches import map_texts
from viewledger.llm.frames import store, with_struct_fields
from viewledger.llm.toxicity.model import ToxicityModel, fit, judge
from viewledger.operators.ranking import drop_exact_duplicates
from viewledger.sources.files import create_literal_df
from viewledger.sources.scratch import delete_materialized

_SCORE_SCHEMA = (
    "struct<score: double, toxic_spans: array<struct<start: int, end: int>>>"
)
_SAMPLE_KEY = ["doc_id", "digest"]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 2000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the documents that `labels` marks as `toxic` (1) or clean (0), joined on `doc_id`.

    The model is fitted on a pseudorandom sample of whole texts, limited to `max_per_class` per
    class and `max_bytes` in total. Features come from the text only.

    Rows with a null id, label or text are ignored. Identical texts are deduplicated and count as
    toxic if any of their labels is toxic. Without toxic examples, every text scores below 0.5.
    """
    texts = docs.select("doc_id", "text", xxhash64("text").alias("digest")).dropna()
    text_sizes = texts.select(*_SAMPLE_KEY, octet_length("text").alias("size"))
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labelled = store(
        text_sizes.filter(col("size") <= max_bytes // 2)
        .join(valid_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    sample = []
    for is_toxic in class_counts:
        rows = (
            labelled.filter(col("toxic") == is_toxic).sort("digest").take(max_per_class)
        )
        with_running_size = zip(rows, accumulate(row.size for row in rows), strict=True)
        sample += [
            row
            for row, _ in takewhile(
                lambda pair: pair[1] <= max_bytes // 2, with_running_size
            )
        ]
    sample_df = create_literal_df(docs.sparkSession, labelled.schema, sample)
    delete_materialized(labelled)

    examples = drop_exact_duplicates(
        texts.join(broadcast(sample_df), _SAMPLE_KEY), _SAMPLE_KEY
    ).collect()
    examples.sort(key=lambda row: row.digest % 2**32)
    sample_counts = Counter(row.toxic for row in examples)
    sample_weights = [
        class_counts[row.toxic] / sample_counts[row.toxic] for row in examples
    ]
    return fit(
        [row.text for row in examples], [row.toxic for row in examples], sample_weights
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `toxic_spans`, its toxic word spans.

    Spans are end-exclusive code point offsets. Null texts and texts without words score 0. Each
    row is scored independently, with no truncation or shuffle. Empty input gives empty output.
    Existing columns are preserved unless they share a name with an added column.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged."""
    return docs.filter(_toxicity_column(model)["score"] < threshold)


def _toxicity_column(model: ToxicityModel) -> Column:
    return map_texts("text", lambda texts: judge(texts, model), _SCORE_SCHEMA)
