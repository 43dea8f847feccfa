"""The price model on held-out listings and its estimates for unpriced listings."""

from tejado.plans import cards, pricing

from conftest import table_dir


def test_holdout_error_is_close_to_or_below_the_city_mean(spark):
    row = pricing.price_estimate_accuracy(spark, table_dir("sf0.1")).first()
    assert row["test_rows"] > 1000
    assert row["model_mae_log"] <= row["baseline_mae_log"] * 1.05


def test_every_unpriced_listing_gets_a_positive_estimate(spark):
    d = table_dir("sf0.01")
    est = pricing.price_estimate_model(spark, d)
    unpriced = cards.unparsed_prices(spark, d).where("city IS NOT NULL AND city <> ''").count()
    blank = est.where("trim(price_text) = ''").count()
    assert est.count() == unpriced + blank
    assert est.where("estimated_price IS NULL OR estimated_price <= 0").count() == 0
