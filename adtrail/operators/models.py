"""Models over listing text: price regression and sub-category classification.

Both are Spark ML pipelines (hashed word counts, distributed training), trained on one row
per link and scored on held-out links. Held-out links are those whose decimal digits sum
to a multiple of 5, a split that is stable across runs and independent of row order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import materialize


def digit_sum(col: F.Column) -> F.Column:
    digits = F.filter(F.split(F.regexp_replace(col, r"[^0-9]", ""), ""), lambda c: c != "")
    return F.aggregate(digits, F.lit(0), lambda acc, d: acc + d.cast("int"))


def is_held_out(link: F.Column) -> F.Column:
    return digit_sum(link) % 5 == 0


def first_rows(texts: DataFrame, condition: F.Column, cols: list) -> DataFrame:
    """Per link, the earliest sighting that meets ``condition``."""
    order = F.struct("seen_at", "sighting_id")
    return (
        texts.where(F.col("link").isNotNull() & condition)
        .groupBy("link").agg(F.min_by(F.struct(*cols), order).alias("_e"))
        .select("link", *[F.col(f"_e.{c}").alias(c) for c in cols])
        .withColumn("held_out", is_held_out(F.col("link")))
    )


def _text(name: str = "name", description: str = "description") -> F.Column:
    return F.concat_ws(" ", F.coalesce(F.col(name), F.lit("")), F.coalesce(F.col(description), F.lit("")))


def price_prediction(texts: DataFrame, num_features: int = 1 << 11, num_tag_features: int = 1 << 6,
                     reg_param: float = 0.05) -> DataFrame:
    """Predicted price of each held-out link's first priced row, from its text, tags,
    sub-category and seller type. The model fits log price, so predictions are positive.

    The hashed feature space stays under 4,096 columns in total, so Spark solves the
    regularized normal equations in one pass over the examples (a Gram matrix of a few
    tens of megabytes per task) instead of running one pass per L-BFGS iteration."""
    ex = first_rows(texts, F.col("price") > 0,
                    ["name", "description", "sub_category", "tags", "is_business_ad", "price"])
    ex = ex.select(
        "link", "held_out", "price", F.coalesce("sub_category", F.lit("")).alias("sub_category"),
        _text().alias("text"),
        F.coalesce(F.array_join("tags", " "), F.lit("")).alias("tag_text"),
        F.when(F.col("is_business_ad"), 1.0).when(~F.col("is_business_ad"), -1.0).otherwise(0.0).alias("seller"),
        F.log(F.col("price").cast("double")).alias("label"),
    )
    # Fitting makes several passes (indexing, solving) and scoring one more; the examples
    # come from a shuffle over all sightings, so they are computed once and checkpointed.
    ex = materialize(ex)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        RegexTokenizer(inputCol="tag_text", outputCol="tag_words", pattern=r"(?U)\s+", toLowercase=True),
        HashingTF(inputCol="tag_words", outputCol="tag_tf", numFeatures=num_tag_features),
        StringIndexer(inputCol="sub_category", outputCol="cat_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="cat_idx", outputCol="cat_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tf", "tag_tf", "cat_vec", "seller"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                         maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(ex.where(~F.col("held_out")))
    scored = model.transform(ex.where(F.col("held_out")))
    return scored.select("link", F.exp("prediction").alias("predicted_price"))


def category_classifier(texts: DataFrame, num_features: int = 1 << 12, reg_param: float = 1e-3) -> DataFrame:
    """Predicted sub-category of each held-out link's first sighting, from name and description only.

    A multinomial logistic regression over hashed words. It holds one weight per label and hashed
    word, so ``num_features`` bounds what each pass sends to the driver and back."""
    ex = first_rows(texts, F.lit(True), ["name", "description", "sub_category"])
    ex = materialize(ex.select("link", "held_out", "sub_category", _text().alias("text")))
    words = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True),
    ]
    labels = StringIndexer(inputCol="sub_category", outputCol="label").fit(ex.where(~F.col("held_out") & F.col("sub_category").isNotNull()))
    learn = Pipeline(stages=[*words, LogisticRegression(regParam=reg_param, maxIter=30, family="multinomial")])
    model = learn.fit(labels.transform(ex.where(~F.col("held_out") & F.col("sub_category").isNotNull())))
    names = IndexToString(inputCol="prediction", outputCol="predicted_sub_category", labels=labels.labels)
    return names.transform(model.transform(ex.where("held_out"))).select("link", "predicted_sub_category")
