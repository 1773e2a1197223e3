"""Complete jobs of ``(spark, root)``; ``JOBS`` names each one for the command line."""

from __future__ import annotations

import inspect

from dockflow.plans import catalog, dump, feed, replay, store, streams


def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2


JOBS = {
    name: fn
    for module in (store, replay, dump, feed, catalog, streams)
    for name, fn in vars(module).items()
    if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module.__name__ and _is_job(fn)
}
