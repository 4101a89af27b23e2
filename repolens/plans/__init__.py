"""Query plans. Each query has a DataFrame-level function and a runner that
takes ``(spark, root)``, reads the tables under ``root`` and returns the
result DataFrame without collecting it."""
