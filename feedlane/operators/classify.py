"""Score editors as bot-like from behaviour, trained on the API's bot flag.

The saved API responses mark bot edits with a ``bot`` flag; the topic's wire
messages do not carry it.  Behaviour features are computed per editor from
the topic's distinct changes, editors seen in the responses are labelled by
whether any of their records carries the flag, and a logistic regression
(Spark MLlib, trained on the executors) scores every editor.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from feedlane.functions import messages as M
from feedlane.functions.timeparse import floor_ntz
from feedlane.operators.responses import once_per_request, records_array
from feedlane.session import materialize

FEATURES = [
    "log_changes", "pages_per_change", "edit_share", "log_share", "new_share",
    "mean_abs_delta_log", "active_hours_share", "night_share", "name_says_bot",
]


def editor_labels(responses: DataFrame) -> DataFrame:
    """Editors of the saved responses, labelled 1.0 when any record has the bot flag."""
    arr = records_array(F.col("body"))
    recs = once_per_request(responses).select(F.explode(arr).alias("r"))
    keys = M.object_keys(F.col("r"))
    user = F.get_json_object(F.col("r"), "$.user")
    return (
        recs.filter(keys.isNotNull() & user.isNotNull())
        .groupBy(user.alias("username"))
        .agg(F.max(F.array_contains(keys, "bot").cast("double")).alias("label"))
    )


def editor_features(changes: DataFrame) -> DataFrame:
    """Behaviour features per editor from distinct changes."""
    rows = changes.filter(F.col("username").isNotNull())
    delta = F.abs(F.col("newsize").cast("bigint") - F.col("oldsize").cast("bigint"))
    agg = rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("pageId").alias("pages"),
        F.avg((F.col("change_type") == "edit").cast("double")).alias("edit_share"),
        F.avg((F.col("change_type") == "log").cast("double")).alias("log_share"),
        F.avg((F.col("change_type") == "new").cast("double")).alias("new_share"),
        F.avg(delta).alias("mean_abs_delta"),
        F.countDistinct(floor_ntz(F.col("timestamp"), 3600)).alias("hours"),
        F.avg((F.hour("timestamp") < 6).cast("double")).alias("night_share"),
    )
    return agg.select(
        "username", "changes",
        F.log1p("changes").alias("log_changes"),
        (F.col("pages") / F.col("changes")).alias("pages_per_change"),
        F.coalesce("edit_share", F.lit(0.0)).alias("edit_share"),
        F.coalesce("log_share", F.lit(0.0)).alias("log_share"),
        F.coalesce("new_share", F.lit(0.0)).alias("new_share"),
        F.log1p(F.coalesce("mean_abs_delta", F.lit(0.0))).alias("mean_abs_delta_log"),
        (F.col("hours") / F.col("changes")).alias("active_hours_share"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.lower("username").endswith("bot").cast("double").alias("name_says_bot"),
    )


def train(features: DataFrame, labels: DataFrame):
    """Fit scaler and logistic regression on editors that have a label."""
    data = features.join(labels, "username")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(data)


def score(model, features: DataFrame) -> DataFrame:
    """Bot probability for every editor of ``features``."""
    out = model.transform(features)
    return out.select("username", *FEATURES, "changes",
                      vector_to_array("probability")[1].alias("bot_score"))


def bot_edit_classifier(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Every editor of the topic with features, its label where known and a bot score."""
    features = materialize(editor_features(changes))
    labels = materialize(editor_labels(responses))
    model = train(features, labels)
    return score(model, features).join(labels, "username", "left").select(
        "username", "changes", *[c for c in FEATURES if c != "log_changes"], "label", "bot_score")
