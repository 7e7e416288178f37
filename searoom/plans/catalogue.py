"""Registry of predefined queries, keyed by name."""

import inspect

from searoom.plans import (
    areas,
    cleaning,
    collisions,
    encounters,
    groups,
    ingest,
    learning,
    maintenance,
    proximity,
    tracks,
    vessels,
)

MODULES = (
    ingest,
    cleaning,
    vessels,
    tracks,
    proximity,
    encounters,
    collisions,
    areas,
    groups,
    maintenance,
    learning,
)

QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
