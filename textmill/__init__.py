"""textmill: text mining and topic modelling of short posts on Spark.

The package is a set of DataFrame-to-DataFrame operators and the jobs built
from them:

- ``sources``    reading the post corpus, lexicon tables and landed CSV exports
- ``functions``  column expressions: entity patterns, cleaning steps, stemming
- ``operators``  entity counts, cleaning profiles, phrases, vectors, LDA,
                 k-means, reductions, metrics, sketches and profiling
- ``plans``      end-to-end jobs that read tables and publish results
- ``streaming``  incremental versions of the counting jobs
"""

__version__ = "0.1.0"
