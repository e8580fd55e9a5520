"""The named jobs of the suite, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file per input table.  Each job
returns a DataFrame; streaming jobs run to the end of the available input and
return what their sink holds.
"""
