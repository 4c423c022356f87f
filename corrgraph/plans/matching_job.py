"""The matching job: a greedy maximal matching of an edge table or of text edge files.

Run from the command line with ``python -m corrgraph.plans.matching_job EDGES OUT [--seed 0] [--text]``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from corrgraph.operators.matching import greedy_matching, large_matching
from corrgraph.plans.clustering_job import input_edges
from corrgraph.sources.text import write_matching


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Greedy maximal matching of an edge table or of text edge files")
    parser.add_argument("edges", help="Parquet edge table with columns src, dst, or text files of 'u,v' lines")
    parser.add_argument("--large", action="store_true", help="at least two thirds of the largest possible size, instead of half")
    parser.add_argument("out", help="output folder (shared storage); its folder 'matching' must be new")
    parser.add_argument("--text", action="store_true", help="read text files; a file with a malformed line is left out and reported")
    parser.add_argument("--seed", type=int, default=0, help="seed of the order in which pairs are taken")
    parser.add_argument("--parts", action="store_true", help="write sorted part files, in parallel, instead of one file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corrgraph-match").getOrCreate()
    build = large_matching if args.large else greedy_matching
    matching = build(input_edges(spark, args.edges, args.text), seed=args.seed)
    output = f"{args.out.rstrip('/')}/matching"
    write_matching(matching, output, single_file=not args.parts)
    print(f"{matching.count()} pairs written to {output}")


if __name__ == "__main__":
    main()
