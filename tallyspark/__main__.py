"""Run one named job from the command line and write its result as Parquet.

    python -m tallyspark list                       # the job names
    python -m tallyspark JOB TABLES_FOLDER OUTPUT   # run JOB on TABLES_FOLDER

On a cluster, submit the same module with ``spark-submit``; the session then
comes from the submit settings. ``spark.checkpoint.dir`` must name a shared
folder there.
"""

from __future__ import annotations

import sys

from tallyspark.jobs import assessment, inventory_changes, inventory_reports, streams
from tallyspark.session import build_session, is_local

MODULES = (inventory_reports, inventory_changes, assessment, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "folder")):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if len(argv) == 1 and argv[0] == "list":
        print("\n".join(sorted(available)))
        return 0
    if len(argv) != 3 or argv[0] not in available:
        print(__doc__)
        return 2
    name, folder, output = argv
    spark = build_session()
    if is_local(spark):
        spark.sparkContext.setLogLevel("WARN")
    available[name](spark, folder).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
