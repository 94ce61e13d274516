"""Run one job from the command line and write its result as Parquet.

    python -m rillet calls.rank_callers_by_calls /data/tables /data/out/callers

The job is ``rillet.plans.<module>.<job>``.  The session comes from
:func:`rillet.session.build_session`; under ``spark-submit`` the submitted
settings (master, checkpoint folder, partitions) apply.
"""

from __future__ import annotations

import argparse
import importlib

from rillet.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job, for example text.word_count")
    parser.add_argument("tables_dir", help="folder holding {table}.parquet inputs")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, when not run through spark-submit")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)

    module_name, _, job_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"rillet.plans.{module_name}"), job_name)
    spark = build_session(f"rillet {args.job}", master=args.master)
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
