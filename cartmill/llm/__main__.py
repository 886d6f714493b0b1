"""`python -m cartmill.llm JOB`: run one corpus job, and show or store its report."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cartmill.job_list import jobs_of, summary
from cartmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = jobs_of("llm")
    parser = argparse.ArgumentParser(
        prog="cartmill.llm",
        epilog="\n".join(f"{name:<23}{summary(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB", help="one of those below")
    parser.add_argument(
        "--source-dir", required=True, help="folder of the input tables"
    )
    parser.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )
    parser.add_argument("--master", help="Spark master, if spark-submit gives none")
    args = parser.parse_args(argv)

    result = jobs[args.job](build_session(args.master), args.source_dir)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
