import pytest


@pytest.fixture(autouse=True)
def default_settings(spark):
    """These operators run with Spark's own settings, where errors in arithmetic are raised."""
    engine = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    yield
    spark.conf.set("spark.sql.ansi.enabled", engine)
