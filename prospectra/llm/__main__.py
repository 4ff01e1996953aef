"""Run one corpus job and write its result as Parquet."""

import argparse

from prospectra.llm import jobs
from prospectra.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.scan_licenses,
        jobs.group_similar_embeddings,
        jobs.tokenize_documents,
        jobs.shard_documents,
        jobs.find_exact_copies,
        jobs.mix_sources,
        jobs.identify_languages,
        jobs.remove_repeated_passages,
        jobs.group_near_duplicates,
        jobs.filter_urls,
        jobs.whiten_embeddings,
        jobs.cluster_embeddings,
        jobs.remove_common_lines,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m prospectra.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
