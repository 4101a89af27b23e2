"""Learned models: spoken-question intent and technology-stack clusters.

Both are Spark ML pipelines, trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.plans.common import repo_language_sizes, source
from repolens.schemas import QUESTION_NAMES
from repolens.session import run_dir

NOT_UNDERSTOOD = "not_understood"


# ---------------------------------------------------------------- intents

def _text_stages() -> list:
    # Case and surrounding white space never reach the model, so they can
    # never change a prediction.
    clean = SQLTransformer(
        statement="SELECT *, lower(regexp_replace(transcript, '^\\\\s+|\\\\s+$', '')) AS text FROM __THIS__"
    )
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    terms = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features")
    return [clean, words, pairs, terms, tf, idf]


def labelled(requests: DataFrame) -> DataFrame:
    names = list(QUESTION_NAMES)
    return requests.where(F.col("intent").isin(*names) & (F.col("transcript") != "")).withColumn(
        "label", F.array_position(F.array(*[F.lit(n) for n in names]), F.col("intent")).cast("double") - 1
    )


def fit_intents(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    lr = LogisticRegression(maxIter=50, regParam=reg, family="multinomial")
    return Pipeline(stages=_text_stages() + [lr]).fit(train)


def predict_intents(model: PipelineModel, requests: DataFrame, min_confidence: float = 0.3) -> DataFrame:
    names = F.array(*[F.lit(n) for n in QUESTION_NAMES])
    scored = model.transform(requests.where(F.col("transcript") != ""))
    conf = F.array_max(vector_to_array("probability"))
    best = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select(
        "request_id",
        F.when(conf >= min_confidence, best).otherwise(F.lit(NOT_UNDERSTOOD)).alias("predicted_intent"),
        conf.alias("confidence"),
    )


def held_out(requests: DataFrame) -> DataFrame:
    return F.pmod(F.col("request_id"), F.lit(5)) == 0


def heldout_accuracy(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    truth = labelled(requests).where(held_out(requests)).select("request_id", "intent")
    joined = truth.join(predictions, "request_id")
    return joined.agg(
        F.count("*").alias("n_heldout"),
        F.avg((F.col("intent") == F.col("predicted_intent")).cast("double")).alias("accuracy"),
    )


def intent_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn transcript -> intent; save the model and its held-out accuracy."""
    requests = source(spark, root, "question_requests")
    train = labelled(requests).where(~held_out(requests))
    model = fit_intents(train)
    out = run_dir(spark, "intent-model")
    model.save(f"{out}/model")
    predictions = predict_intents(model, requests)
    path = f"{out}/predictions"
    predictions.write.parquet(path)
    written = spark.read.parquet(path)
    heldout_accuracy(written, requests).write.json(f"{out}/heldout_accuracy")
    return written


# ---------------------------------------------------------------- clusters

def language_shares(languages: DataFrame) -> DataFrame:
    """``repo_name, lang, share``: each language's part of its repository's bytes."""
    sizes = repo_language_sizes(languages).where(F.col("size").isNotNull() & (F.col("size") > 0))
    totals = sizes.groupBy("repo_name").agg(F.sum("size").alias("total"))
    return sizes.join(totals, "repo_name").select("repo_name", "lang", (F.col("size") / F.col("total")).alias("share"))


def share_vectors(shares: DataFrame) -> DataFrame:
    """One sparse vector of shares per repository, with its largest share as ``top``."""
    # One row per language: small however many repositories there are.
    places = shares.select("lang").distinct().select(
        "lang", (F.row_number().over(Window.orderBy("lang")) - 1).alias("place"))
    size = places.count()
    sparse = F.udf(lambda entries: Vectors.sparse(size, [(e.place, e.share) for e in entries]), VectorUDT())
    return shares.join(places, "lang").groupBy("repo_name").agg(
        sparse(F.sort_array(F.collect_list(F.struct("place", "share")))).alias("features"),
        F.max(F.struct("share", "lang")).alias("top"))


def cluster_repos(languages: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    vectors = share_vectors(language_shares(languages))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "repo_name", F.col("cluster").cast("int").alias("cluster"),
        F.col("top.lang").alias("top_language"), F.col("top.share").alias("top_share"),
    )


def repo_language_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Cluster repositories by their language byte shares (k-means)."""
    return cluster_repos(source(spark, root, "source_languages"), k)
