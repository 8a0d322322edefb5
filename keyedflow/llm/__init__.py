"""Operators that prepare text for training language models, each a module of its own.

    quality_classifier  boosted trees over text statistics that score a document's quality
    quality_rules       rules on words, repetition and distance from a language's usual text
    toxicity            a sparse linear model over hashed words and word pairs
    near_duplicates     SimHash fingerprints linked through vantage-point trees
    decontamination     finding and removing passages of benchmark items
    license_scan        licences of files, found by likeness to templates and inherited by folder
    url_filters         allow and block rules for hosts and paths
    token_counts        exact token counts, also of huge texts
    token_records       token ids in checksummed binary records with an index
    token_codec         texts to token ids and back
    periodic_runs       stretches of words that repeat with a fixed period
    prefix_trie         the beginnings that conversations share
    packing             documents packed into sequences of a fixed length
"""

import sys

from pyspark import cloudpickle

# Python workers receive the functions of these modules by value, so they need not import them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
