"""Batch jobs. Each public function takes ``(spark, data_dir)`` - a session and the folder that
holds the input tables as ``<name>.parquet`` - and returns a lazy DataFrame; nothing runs until
the caller writes or collects it (jobs that must store tables first say so)."""
