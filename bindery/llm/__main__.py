"""CLI entry point: ``python -m bindery.llm NAME --data FOLDER --output PATH``."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from bindery.llm import queries
from bindery.session import session_builder

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one training-data operator to a folder's documents, and write its report as Parquet."""
    parser = ArgumentParser("bindery.llm", description=main.__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the reports below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with the documents, and labels for toxicity",
    )
    parser.add_argument("--output", required=True, help="a new path for the result")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:18}{fn.__doc__.splitlines()[0]}" for name, fn in QUERIES.items()
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](session_builder().getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
