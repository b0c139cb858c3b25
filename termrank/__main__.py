"""Command line: ``python -m termrank search CORPUS OUT STOPWORDS QUERY [K]`` and ``... index CORPUS OUT STOPWORDS``.

CORPUS is a folder of text files (one document per top-level file), STOPWORDS
and QUERY are text files with one verbatim term per line, OUT is the output
folder (stages, ranking and typed copies; it must not exist unless --overwrite
or, for ``index``, --resume is given). ``search`` prints the top K documents as
``rank<TAB>doc<TAB>score`` lines.
"""

from __future__ import annotations

import argparse
import sys

from termrank.functions.ranking import DEFAULT_K
from termrank.plans.runs import run_search, store_index
from termrank.session import local_session
from termrank.sources.corpus import read_corpus_folder
from termrank.sources.stoplists import read_term_file


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termrank")
    sub = parser.add_subparsers(dest="command", required=True)
    search = sub.add_parser("search", help="rank the corpus against a query file")
    index = sub.add_parser("index", help="build and store the index of a corpus")
    for p in (search, index):
        p.add_argument("corpus")
        p.add_argument("out")
        p.add_argument("stopwords")
        p.add_argument("--overwrite", action="store_true")
        p.add_argument("--master", default=None, help="run locally on this many cores (for example 8)")
    search.add_argument("query")
    search.add_argument("k", nargs="?", type=int, default=DEFAULT_K)
    search.add_argument("--weighted", action="store_true", help="repeated query lines count more than once")
    index.add_argument("--resume", action="store_true", help="continue a stopped build in OUT")
    args = parser.parse_args(argv)

    if args.master:
        spark = local_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("termrank").getOrCreate()
    corpus = read_corpus_folder(spark, args.corpus)
    stop = read_term_file(spark, args.stopwords)
    if args.command == "index":
        store_index(spark, corpus, stop, args.out, overwrite=args.overwrite, resume=args.resume)
        return 0
    top = run_search(spark, corpus, stop, read_term_file(spark, args.query), args.out, args.k,
                     args.weighted, args.overwrite)
    for row in top.collect():
        print(f"{row.rank}\t{row.doc_id}\t{row.score}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
