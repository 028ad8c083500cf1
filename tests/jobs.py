"""Every job of the library by name, for tests."""

from ledgerlens.plans import loads, reports
from ledgerlens.streaming import jobs as streams

MODULES = (reports, loads, streams)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def jobs_with_sql():
    from importlib import resources
    folder = resources.files("ledgerlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
