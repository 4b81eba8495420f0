"""Run one step of a settings document as a Spark job.

    spark-submit --py-files strata.zip strata/submit.py <settings file> <step> [name=value ...]

The settings file is JSON text on any file system that Spark reads.  The other
arguments fill its ``${name}`` variables.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from strata.plans.pipeline import load_settings, render, run_step
from strata.session import build_session


def run_file(spark: SparkSession, settings_file: str, step: str, **variables: str) -> str:
    """Run ``step`` of the settings in ``settings_file``; returns the path of the written table."""
    text = spark.read.text(settings_file, wholetext=True).first()[0]
    return run_step(spark, render(load_settings(text), **variables), step)


def main(arguments: list[str]) -> None:
    if len(arguments) < 2:
        sys.exit(__doc__)
    settings_file, step, *rest = arguments
    variables = dict(x.split("=", 1) for x in rest)
    print(run_file(build_session(app_name=f"strata {step}"), settings_file, step, **variables))


if __name__ == "__main__":
    main(sys.argv[1:])
