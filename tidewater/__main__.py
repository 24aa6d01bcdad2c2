"""Run one job from the command line and write its result as Parquet.

    python -m tidewater <job> <data_dir> <output_dir> [--master local[8]] [--cluster]
    python -m tidewater --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater.plans import (comments, community, custom, exports, impact, lateness, participation, questions,
                             streams, tag_trends, topics)

MODULES = (questions, comments, exports, topics, streams, custom, lateness, community, tag_trends, participation,
           impact)


def jobs() -> dict:
    """Every public job of the plans modules: functions of (spark, data_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output_dir", nargs="?", help="where the result is written")
    parser.add_argument("--master", default=None)
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output_dir) or args.job not in registry:
        parser.print_help()
        return 2
    from tidewater.session import build_session
    spark = build_session(args.master, app_name=f"tidewater-{args.job}", cluster=args.cluster)
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
