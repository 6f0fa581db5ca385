"""End-to-end jobs: the scoring pipeline and the reports built on it.

Modules here hold functions of ``(spark, tables_dir)`` that read the input tables from
``tables_dir`` and return a DataFrame, plus the pipeline functions they share.
"""
