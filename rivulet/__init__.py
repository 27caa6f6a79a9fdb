"""rivulet: PySpark jobs for exploratory SQL, validated nested-JSON loads,
order and profile streams, and MLlib workflows.

Every public function takes and returns Spark DataFrames (or starts Spark
streaming queries); nothing on the data path runs in the driver process.
"""

__version__ = "0.1.0"
