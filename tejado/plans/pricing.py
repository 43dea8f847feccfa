"""Estimating listing prices from type, rooms and city.

Listings shown without a number ('Llame', 'Consultar', '') still carry a type,
room counts and a city. A linear model on the log price, with one-hot type and
city and the room counts, is fit on the priced listings with Spark ML
(distributed: the indexers are aggregations and the solver uses tree
aggregation) and applied to the unpriced ones. Unknown cities or types at
estimate time fall into a shared "unseen" category instead of failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions import text
from tejado.operators import summary as summ
from tejado.plans.cards import clean_card_listings
from tejado.sources.tables import read_table

FEATURE_TEXT = ("type_label", "city")
HOLDOUT_FRACTION = 0.2


def model_input(listings: DataFrame) -> DataFrame:
    """Clean listings with a non-empty city, their price_usd and the model's features."""
    return summ.with_city(listings).withColumns({
        "price_usd": text.parse_price("price"),
        "type_label": F.coalesce(text.strip_unicode("type"), F.lit("")),
        "bedrooms_f": F.col("bedrooms").cast("double"),
        "bathrooms_f": F.col("bathrooms").cast("double"),
    })


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in FEATURE_TEXT]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURE_TEXT],
                            outputCols=[f"{c}_vec" for c in FEATURE_TEXT], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURE_TEXT] + ["bedrooms_f", "bathrooms_f"],
                                outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="log_price", regParam=reg_param,
                             elasticNetParam=0.0, predictionCol="log_estimate")
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def training_rows(inputs: DataFrame) -> DataFrame:
    return inputs.where(F.col("price_usd") > 0).withColumn("log_price", F.log(F.col("price_usd").cast("double")))


def fit_price_model(inputs: DataFrame) -> PipelineModel:
    return price_pipeline().fit(training_rows(inputs))


def estimate_missing_prices(listings: DataFrame) -> DataFrame:
    """Estimated prices for listings whose price text is not a number."""
    inputs = model_input(listings)
    model = fit_price_model(inputs)
    missing = inputs.where(F.col("price_usd").isNull())
    return model.transform(missing).select(
        "crawl_id", "page_id", "row_no", "col_no", "city", "type", "bedrooms", "bathrooms",
        F.col("price").alias("price_text"),
        F.round(F.exp("log_estimate"), 2).alias("estimated_price"),
    )


def holdout_accuracy(listings: DataFrame, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Held-out error of the model and of the per-city mean, on a deterministic split by slot.

    One row: test_rows, model_mae_log, baseline_mae_log (mean absolute error of
    the log price; the baseline predicts the mean log price of the city in the
    training rows, or the global mean for unseen cities).
    """
    rows = training_rows(model_input(listings))
    bucket = F.abs(F.xxhash64("page_id", "row_no", "col_no")) % 1000
    rows = rows.withColumn("_test", bucket < int(fraction * 1000))
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    model = price_pipeline().fit(train)
    scored = model.transform(test)
    city_mean = train.groupBy("city").agg(F.avg("log_price").alias("_city_mean"))
    overall = train.agg(F.avg("log_price")).first()[0]
    scored = scored.join(city_mean, "city", "left")
    base = F.coalesce(F.col("_city_mean"), F.lit(overall))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("log_estimate") - F.col("log_price"))).alias("model_mae_log"),
        F.avg(F.abs(base - F.col("log_price"))).alias("baseline_mae_log"),
    )


def _listings(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_card_listings(read_table(spark, table_dir, "scraped_cards"))


def price_estimate_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Learn price from type, rooms and city; estimate prices of listings shown without one."""
    return estimate_missing_prices(_listings(spark, table_dir))


def price_estimate_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Held-out accuracy of the price model against a per-city mean."""
    return holdout_accuracy(_listings(spark, table_dir))
