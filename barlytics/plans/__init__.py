"""Jobs of the form ``(spark, root) -> DataFrame``, one module per area, with reference SQL beside them."""
