"""Run one job and write its result as Parquet.

    python -m rivulet orders.country_sales_by_hour /data/landing /data/out/sales_by_hour

The job is named ``<module>.<function>`` under ``rivulet.plans``.  The session
comes from the usual ``spark-submit`` / ``SPARK_*`` configuration; jobs that
stream or stage data need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from rivulet.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> under rivulet.plans")
    parser.add_argument("base_dir", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"rivulet.plans.{module_name}"), function_name)
    spark = build_session(app_name=f"rivulet {args.job}")
    job(spark, args.base_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
