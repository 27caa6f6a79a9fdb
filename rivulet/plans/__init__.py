"""Named jobs over the project's tables.  Every ``(spark, base_dir)``
function reads its inputs from ``base_dir`` and returns a DataFrame."""
