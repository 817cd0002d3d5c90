"""Apply a corpus operator to the tables in a folder and write the result as Parquet."""

import argparse
import inspect

from shelfcast.llm import queries
from shelfcast.session import build_session


def main() -> None:
    registry = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=registry, metavar="NAME", help="one of those listed below"
    )
    parser.add_argument("input", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()

    spark = build_session()
    query = registry[arguments.name]
    if query is queries.training_shards:
        query(spark, arguments.input, arguments.output)
    else:
        query(spark, arguments.input).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
