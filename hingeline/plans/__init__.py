"""End-to-end jobs over a folder of tables; each public function takes ``(spark, root)``."""
