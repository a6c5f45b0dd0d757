"""Command line: run one job over a folder of input tables and print or save its result.

    python -m talentscope <job> <tables_dir> [--output PATH] [--show N]
"""

from __future__ import annotations

import argparse
import inspect

from talentscope.plans import (
    analysis,
    consensus,
    features,
    history,
    incremental,
    ingest,
    modelling,
    players,
    profiling,
    reports,
    tuning,
    voting,
)
from talentscope.streaming import jobs as streaming

_MODULES = [
    features, incremental, profiling, reports, analysis, ingest, modelling, tuning, history, players, consensus, voting, streaming,
]


def available_jobs() -> dict[str, object]:
    """Every public function of the plan modules taking (spark, tables_dir) and
    returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__ and not name.startswith("classify_"):
                continue
            try:
                signature = inspect.signature(fn)
            except (TypeError, ValueError):
                continue
            returns = str(signature.return_annotation)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and "DataFrame" in returns:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m talentscope", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    from talentscope.session import local_session

    spark = local_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
