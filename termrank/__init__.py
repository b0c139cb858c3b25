"""termrank: keyword ranking of text collections with a length-normalized TF-IDF index on Spark.

Every step is a DataFrame-in, DataFrame-out function built from native Spark
expressions, so intermediate tables (term counts, document frequencies, TF-IDF
values, normalized weights, scores) can be inspected, stored and reused.

Sub-packages:

* ``functions``  column expressions: the term rule, ranking keys, stage-line formats
* ``sources``    readers and writers: corpus folders, stop lists, queries, stored stages
* ``operators``  index building, query matching, scoring, ranking, similarity, sketches
* ``plans``      end-to-end jobs over named tables (one function per job)
* ``streaming``  Structured Streaming jobs that keep counts, answers and the index current
"""

from termrank.functions.terms import terms_of
from termrank.operators.index import build_index, Corpus
from termrank.operators.search import query_index, search
from termrank.plans.runs import run_search, store_index

__all__ = ["terms_of", "build_index", "Corpus", "query_index", "search", "run_search", "store_index"]
