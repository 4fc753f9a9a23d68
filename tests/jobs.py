"""Find a query's job function by name across the library modules."""

import importlib

MODULES = [
    "lakewarden.operators.inventory", "lakewarden.operators.targets", "lakewarden.operators.locations",
    "lakewarden.operators.profiling", "lakewarden.operators.pii", "lakewarden.operators.catalog",
    "lakewarden.operators.review", "lakewarden.operators.notify", "lakewarden.operators.browse",
    "lakewarden.operators.reports", "lakewarden.operators.redaction", "lakewarden.operators.audit",
    "lakewarden.operators.history", "lakewarden.operators.column_classifier", "lakewarden.streaming.listing_streams",
    "lakewarden.plans.discovery", "lakewarden.plans.governance",
]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def table(spark, name, rows):
    """A DataFrame of one input table from dicts; missing columns are null."""
    from lakewarden.sources.tables import SCHEMAS

    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
