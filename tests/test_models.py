from pyspark.sql import functions as F

from repolens.plans import models as M
from repolens.schemas import QUESTION_NAMES


def test_intent_classifier_accuracy_and_law(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/question_requests.parquet")
    preds = M.intent_classifier(spark, sf001)
    acc = M.heldout_accuracy(preds, requests).collect()[0]
    assert acc.n_heldout > 0 and acc.accuracy >= 0.9
    assert preds.count() == requests.where("transcript != ''").count()
    assert preds.where(~F.col("predicted_intent").isin(*QUESTION_NAMES, M.NOT_UNDERSTOOD)).count() == 0
    assert preds.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    # Changing case and surrounding white space leaves every prediction as it was.
    model = M.fit_intents(M.labelled(requests).where(~M.held_out(requests)))
    base = M.predict_intents(model, requests)
    noisy = requests.withColumn("transcript", F.concat(F.lit("  "), F.upper("transcript"), F.lit("\t ")))
    changed = M.predict_intents(model, noisy).withColumnRenamed("predicted_intent", "p2").join(base, "request_id")
    assert changed.where("p2 != predicted_intent").count() == 0


def test_repo_language_clusters(spark, sf001):
    out = M.repo_language_clusters(spark, sf001, k=4)
    rows = out.collect()
    assert rows and all(0 <= r.cluster < 4 for r in rows)
    assert len({r.repo_name for r in rows}) == len(rows)
