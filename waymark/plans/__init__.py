"""Jobs over a folder of raw tables. Every public function takes
``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame."""
