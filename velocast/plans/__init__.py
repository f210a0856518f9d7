"""Named batch jobs.

Each job function takes ``(spark, data_dir)`` - ``data_dir`` holding the raw
``station_snapshots``, ``synop_lines`` and ``calendar_pages`` Parquet
tables - plus optional parameters, and returns its result as a DataFrame.
Jobs that save results write below the session's work root unless an
output folder is given.
"""
