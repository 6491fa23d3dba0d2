"""Jobs: functions of ``(spark, data_dir)`` that read the input tables and return
one result DataFrame each. ``data_dir`` holds ``<table>.parquet`` per table.
"""
