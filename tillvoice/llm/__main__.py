"""The command line of the corpus jobs: ``python -m tillvoice.llm JOB --source-dir RAW``."""

import argparse
import inspect
from collections.abc import Sequence

from tillvoice.llm import queries
from tillvoice.session import build_session
from tillvoice.sources.tables import Table

JOBS = (
    queries.quality_classifier,
    queries.language_id,
    queries.url_filter,
    queries.pii_scan,
    queries.secret_scan,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.best_fit_packing,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillvoice.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="TABLE", help="store the result, not show it"
        )
        for name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=name == "source_dir"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    spark = build_session()
    result_df = job(spark, **options)
    if save_path:
        Table(spark, save_path).replace(result_df)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
