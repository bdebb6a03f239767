"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mapseam.catalogue import discover_jobs
from mapseam.errors import MapseamError
from mapseam.plans.catalog import link_named_tables, snap_tables_in_place
from mapseam.plans.dumps import link_dump, script_updates, snap_dump
from mapseam.plans.exchange import load_connector_files

_POSITIONAL = {
    "data_dir": "the folder with the delivered <table>.parquet, catalog:<schema> or dump:<file>",
    "dump": "a plain SQL dump of the database, as <file> or <file>#<schema>",
    "output_dir": "the folder in which jobs publish their tables",
    "schema": "the catalog schema that holds the layers",
    "layer": "the layer to snap, such as road_edges",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="mapseam",
        description="Quality control and repair of topographic vector layers.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    jobs_without_data_dir = (
        link_named_tables,
        load_connector_files,
        snap_tables_in_place,
    )
    dump_jobs = link_dump, script_updates, snap_dump
    jobs = discover_jobs() | {
        job.__name__: job for job in (*jobs_without_data_dir, *dump_jobs)
    }
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save-as", help="write the returned rows to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name in _POSITIONAL:
                command.add_argument(parameter.name, help=_POSITIONAL[parameter.name])
            else:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag,
                    default=parameter.default,
                    **_infer_option_kwargs(parameter.default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, and save its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    save_as = arguments.pop("save_as")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mapseam").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"mapseam {job.__name__}").getOrCreate()
    try:
        result_df = job(spark, **arguments)
    except MapseamError as error:
        print(f"mapseam: {error}", file=sys.stderr)
        return 1
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show(truncate=120)
    return 0


def _infer_option_kwargs(default: object) -> dict[str, object]:
    """Infer ``add_argument`` keyword arguments from an option's default value."""
    if isinstance(default, bool):
        return {"action": "store_true"}
    if default is None:
        return {}
    if isinstance(default, dict):
        return {
            "nargs": "+",
            "type": lambda pair: pair.split("=", 1),
            "metavar": "KEY=VALUE",
        }
    if default == ():
        return {"nargs": "+"}
    if isinstance(default, tuple):
        return {
            "nargs": len(default),
            "type": type(default[0]),
            "help": f"default: {default}",
        }
    return {"type": type(default), "help": f"default: {default}"}
