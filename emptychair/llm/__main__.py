"""CLI entry point that runs one corpus job via ``python -m emptychair.llm`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from emptychair.llm import jobs
from emptychair.session import cluster_session
from emptychair.workspace import scratch_space

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicate_classes,
        jobs.boilerplate_report,
        jobs.repeated_span_report,
        jobs.credential_report,
        jobs.quality_scores,
        jobs.quality_verdicts,
        jobs.language_model_scores,
        jobs.contamination_report,
        jobs.source_mixture,
        jobs.token_export,
    )
}


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        "emptychair.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", choices=JOBS)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="a new folder for the job's report, and for the token store if it writes one",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` and write its result to ``report`` as Parquet. Output is never overwritten."""
    arguments = _build_parser().parse_args(argv)
    spark = cluster_session()
    job = JOBS[arguments.job]
    options = (
        {"output_dir": f"{arguments.output}/tokens"} if job is jobs.token_export else {}
    )
    with scratch_space(spark):
        job(spark, arguments.data_dir, **options).write.parquet(
            f"{arguments.output}/report"
        )


if __name__ == "__main__":
    main()
