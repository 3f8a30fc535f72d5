"""Command-line interface with one subcommand per job. Run with ``python -m sightline`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from sightline.jobs import (
    clean,
    end_to_end,
    explore,
    follow,
    legacy,
    load,
    preprocess,
    recommend,
    refresh,
    train,
)
from sightline.operators.recommending import DEFAULT_TOP_N
from sightline.operators.scoring import DEFAULT_ALPHA
from sightline.session import build_session
from sightline.sources.tables import read_table

STAGES = ("clean", "train", "recommend")


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sightline").setLevel(logging.INFO)
    job = options.pop("job")
    job(build_session(), **options)


class _NamedPathsAction(argparse.Action):
    """Parse ``TABLE=PATH`` arguments, such as ``cities=City.xlsx``, into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error("Give each workbook file or folder as TABLE=PATH.")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sightline", description="Visit analytics and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., object], *arg_names: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    add_command(
        "load-sheets", load.load_sheets, "table", "workbook_path", "data_folder"
    )
    add_command(
        "load-uploads", load.load_upload_folder, "upload_folder", "output_folder"
    )
    add_command("clean", clean.clean_tables, "input_folder", "output_folder")
    add_command(
        "clean-workbooks",
        clean.clean_workbook_folder,
        "upload_folder",
        "lookup_folder",
        "output_folder",
    )
    workbook_parsers = (
        add_command("load-lookups", load.load_lookup_files, "output_folder"),
        add_command("clean-sheets", clean.clean_workbook_files, "output_folder"),
        add_command(
            "refresh-lookups",
            refresh.refresh_from_files,
            "store_folder",
            "output_folder",
        ),
    )
    for command_parser in workbook_parsers:
        command_parser.add_argument(
            "workbook_paths", nargs="+", action=_NamedPathsAction, metavar="TABLE=PATH"
        )
    add_command("import-master", legacy.import_master, "export_csv", "output_folder")
    add_command(
        "quarantine", clean.quarantine_rejected, "input_folder", "output_folder"
    )
    add_command(
        "preprocess", preprocess.preprocess_master, "master_csv", "output_folder"
    )
    add_command(
        "preprocess-batch",
        preprocess.preprocess_batch,
        "state_folder",
        "batch_csv",
        "output_folder",
    )
    add_command("explore", explore.explore_master, "processed_csv", "output_folder")
    add_command("train", train.train_models, "master_csv", "bundle_folder")
    add_command("factorize", train.train_factors, "master_csv", "pass_folder")
    add_command("serve", _serve, "bundle_folder", "input_folder", "output_folder")
    recommend_parser = add_command(
        "recommend", _recommend, "bundle_folder", "input_folder", "output_folder"
    )
    suggest_parser = add_command("suggest", _suggest, "bundle_folder")
    suggest_parser.add_argument("user_id", type=int)
    for command_parser in (recommend_parser, suggest_parser):
        command_parser.add_argument(
            "--top-n", type=int, default=DEFAULT_TOP_N, help="length of a list"
        )
        command_parser.add_argument(
            "--alpha",
            type=float,
            default=DEFAULT_ALPHA,
            help="weight of the collaborative score",
        )
    run_parser = add_command("run", _run, "input_folder", "work_folder")
    run_parser.add_argument("--stage", choices=STAGES, help="run this stage alone")
    merge_parser = add_command("merge", follow.merge_years)
    follow_parser = add_command("follow", follow.run_incremental_merge)
    for command_parser, result_choices in (
        (merge_parser, follow.VISIT_RESULTS),
        (follow_parser, follow.RESULTS),
    ):
        command_parser.add_argument("result", choices=result_choices)
        command_parser.add_argument("input_folder")
        command_parser.add_argument("store_folder")
    follow_parser.add_argument(
        "--bundle-folder", help="the saved bundle, for answers and predictions"
    )
    follow_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when caught up",
    )
    follow_parser.add_argument(
        "--compact-every", type=int, help="rewrite the store after this many batches"
    )
    return parser


def _serve(
    spark: SparkSession, bundle_folder: str, input_folder: str, output_folder: str
) -> None:
    """Serve the recommendation requests in the input folder using a saved model bundle."""
    recommend.serve_requests(
        spark,
        bundle_folder,
        read_table(spark, input_folder, "rec_requests"),
        output_folder,
    )


def _recommend(
    spark: SparkSession,
    bundle_folder: str,
    input_folder: str,
    output_folder: str,
    **options
) -> None:
    """Write recommendations for each traveler in the input folder using a saved model bundle."""
    travelers_df = read_table(spark, input_folder, "travelers")
    recommend.recommend_to_all(
        spark, bundle_folder, travelers_df, output_folder, **options
    )


def _suggest(spark: SparkSession, **options) -> None:
    """Print recommendations for one user using a saved model bundle."""
    print(
        "\n".join(recommend.suggest(spark, **options))
        or "This user has already rated every attraction."
    )


def _run(
    spark: SparkSession, input_folder: str, work_folder: str, stage: str | None
) -> None:
    """Run the clean, train and recommend stages, skipping any that are already complete."""
    getattr(end_to_end.EndToEndRun(spark, input_folder, work_folder), stage or "run")()
