"""Laws of the feature build on the sf0.01 tables."""

from pyspark.sql import functions as F

from offerlens.operators import features
from offerlens.plans import jobs
from offerlens.plans.feature_build import FeatureBuild


def test_feature_table_laws(spark, sf001):
    build = FeatureBuild(spark, sf001)
    table = build.feature_table
    assert table.columns == list(features.FEATURE_COLUMNS)
    model_cols = list(features.FEATURE_COLUMNS[5:])
    nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in model_cols]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    lo = table.agg(F.min("became_member_on")).first()[0]
    assert lo == 0
    assert table.count() == build.combined.count()


def test_split_laws(spark, sf001):
    build = FeatureBuild(spark, sf001)
    split = build.split
    assert split.count() == build.examples.count()
    no_training = (split.where(F.col("cutoff").isNotNull()).groupBy("person")
                   .agg(F.max("training_label").alias("t")).where("t = 0").count())
    assert no_training == 0
    labels = build.examples.where((F.col("duration_view").isNull()) != (F.col("label") == 0)).count()
    assert labels == 0 and build.examples.where(F.col("duration_view") < 0).count() == 0


def test_customer_features_one_row_per_customer(spark, sf001):
    out = jobs.customer_features_job(spark, sf001)
    rows, ids = out.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
    assert rows == ids


def test_offer_features_keep_every_catalog_offer(spark, sf001):
    out = jobs.offer_features_job(spark, sf001)
    assert out.count() == 20
    assert set(out.columns) == {"id", "offer_type", "reward", "duration", "web", "social",
                                "max_duration_view_portfolio"}


def test_quality_report_and_strict_mode(spark, sf001):
    import pytest
    from offerlens.operators.checks import DataQualityError
    report = jobs.data_quality_report_job(spark, sf001)
    assert {r.check for r in report.collect()} == {"label_count", "train_share", "entity_coverage",
                                                    "feature_coverage", "offer_join", "customer_join"}
    if report.where(~F.col("passed")).count():
        with pytest.raises(DataQualityError):
            jobs.data_quality_report_job(spark, sf001, strict=True)
