"""Registry of all named queries, for lookup by name at runtime."""

from __future__ import annotations

import inspect

from quoteloom.plans import evaluation, features, ingest, live, market, models, store

QUERIES = {
    name: function
    for module in (ingest, live, store, market, features, models, evaluation)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
