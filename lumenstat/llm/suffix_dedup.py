"""De-duplication of long passages by a sparse set of suffixes.

Of all suffixes only those are kept that start at a minimiser: the run of ``PREFIX``
words with the smallest hash among all that fit into some window.  Every window holds
one, chosen by its own words.  Suffixes meet by the hash of their first words; they are not
sorted.  Where equal beginnings come from different documents, all windows around them are
compared by hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lumenstat.llm.common import Stage
from lumenstat.llm.repeats import digests, remove_repeats
from lumenstat.llm.words import Words, least_in, run_hashes
from lumenstat.sources.tables import read_table

#: Words at the start of a suffix that are hashed.
PREFIX = 20


def minimisers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window, the suffix inside it whose first words have the smallest hash."""
    starts = words.starts(window)
    if not len(starts):
        return words.hashes[:0], starts, starts
    hashes = run_hashes(words.hashes, PREFIX)
    at = np.unique(least_in(hashes, starts, starts + window - PREFIX + 1))
    return hashes[at], at, np.full(len(at), PREFIX)


def remove_repeated_suffixes(docs: DataFrame, stage: Stage) -> DataFrame:
    """See :func:`lumenstat.llm.repeats.remove_repeats`."""
    return remove_repeats(docs, stage, minimisers)


def without_repeated_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and digest of what is left for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return digests(remove_repeated_suffixes(docs, Stage(spark, "suffix-dedup")))
