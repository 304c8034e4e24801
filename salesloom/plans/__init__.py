"""Jobs and queries of the pipeline, each a function of a Spark session and
the landing folder (``(spark, landing_dir) -> DataFrame``), built from
DataFrame transformations in the layers below."""

import functools

from salesloom.session import prepare


def job(fn):
    """Mark a ``(spark, landing_dir)`` entry point: it runs with the
    pipeline's session settings applied."""
    @functools.wraps(fn)
    def run(spark, landing_dir, *args, **kwargs):
        prepare(spark)
        return fn(spark, landing_dir, *args, **kwargs)
    return run
