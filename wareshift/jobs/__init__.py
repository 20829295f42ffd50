"""Entry points ``job(spark, folder) -> DataFrame`` over a folder of raw tables."""
