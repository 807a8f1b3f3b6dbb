"""Whole reports and jobs over a folder of tables: ``fn(spark, root)``."""
