"""A learned question router trained on the agents that screens forced.

Spark ML pipeline: word tokens hashed to term counts and a multinomial naive
Bayes model, trained in a single distributed pass over the labelled calls
outside a hold-out, then applied to every call.  Features depend on the
message text only, so equal texts always get equal predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, is_blank
from .audit import route_intent


def holdout(audit_id) -> Column:
    """Calls held out for evaluation: audit ids ending in 0, 1, 2 or 3."""
    c = F.col(audit_id) if isinstance(audit_id, str) else audit_id
    return F.substring(c, -1, 1).isin("0", "1", "2", "3")


def router_pipeline(num_features: int = 1 << 16, smoothing: float = 0.5) -> Pipeline:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{Nd}]+",
                           toLowercase=True)
    counts = HashingTF(inputCol="_words", outputCol="_features", numFeatures=num_features)
    model = NaiveBayes(featuresCol="_features", labelCol="_y", smoothing=smoothing,
                       modelType="multinomial")
    return Pipeline(stages=[words, counts, model])


def learned_intent_router(calls: DataFrame) -> DataFrame:
    """Train on forced, non-hold-out calls; predict an agent for every call."""
    data = calls.select("audit_id", F.coalesce("message_text", F.lit("")).alias("_text"),
                        clean_text("forced_agent").alias("_label"),
                        (~is_blank("forced_agent")).alias("_labelled"))
    train = data.filter(F.col("_labelled") & ~holdout("audit_id"))
    if train.limit(1).count() == 0:
        # Nothing to learn from: fall back to the ordered text patterns.
        return calls.select("audit_id", route_intent("message_text").alias("predicted_agent"))
    indexer = StringIndexer(inputCol="_label", outputCol="_y").fit(train)
    fitted = router_pipeline().fit(indexer.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_agent",
                             labels=indexer.labels)
    return to_label.transform(fitted.transform(data)).select("audit_id", "predicted_agent")
