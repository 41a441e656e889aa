"""Run one job from the command line.

    spark-submit --py-files strata.zip -m strata <job> <source_dir> [--output PATH] [--set NAME=VALUE ...]
    python -m strata --list

``<job>`` is any function of ``strata.jobs.*`` that takes a session and a
source folder. Its result is written as Parquet to ``--output`` or, without
it, a few rows are shown. ``--set`` gives the job's further parameters, such as
``--set as_of=2025-11-03`` or ``--set fmt=csv``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib
import inspect
from collections.abc import Callable

JOB_MODULES = ["strata.jobs.clinical", "strata.jobs.appointments", "strata.jobs.scale",
               "strata.jobs.streams"]


def available_jobs() -> dict:
    """Public functions of the job modules taking ``spark`` and ``source_dir``
    (any further parameters have defaults)."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "source_dir"] and rest_optional:
                jobs[name] = fn
    return jobs


def job_parameters(job: Callable, settings: list[str]) -> dict:
    """The ``NAME=VALUE`` settings as arguments of ``job``, in the types of its defaults."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values = {}
    for name, _, text in (s.partition("=") for s in settings):
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        default = known[name].default
        if isinstance(default, _dt.date):
            values[name] = _dt.date.fromisoformat(text)
        elif isinstance(default, tuple):
            values[name] = tuple(text.split(","))
        else:
            values[name] = type(default)(text)
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job or missing source folder: {args.job}")
    try:
        parameters = job_parameters(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    from strata.session import build_session
    spark = build_session()
    result = jobs[args.job](spark, args.source_dir, **parameters)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
