"""`python -m feedmill.llm QUERY DATA_DIR` runs a corpus query on a data folder."""

import argparse

from feedmill.llm import queries
from feedmill.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="feedmill.llm", description=queries.__doc__)
    parser.add_argument("name", choices=queries.__all__)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, some rows are shown",
    )
    args = parser.parse_args()
    result_df = getattr(queries, args.name)(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
