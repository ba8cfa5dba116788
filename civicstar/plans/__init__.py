"""The jobs: each public function of ``(spark, source_dir)`` returns a DataFrame."""
