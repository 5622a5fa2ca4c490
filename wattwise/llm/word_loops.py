"""Loops in texts: stretches of words that repeat with a fixed period.

Every word looks up where the words that begin at it were last seen.  As long
as neighbouring words find theirs at the same distance, one diagonal grows;
when it ends, it is a loop if it is long enough.  The lookup takes at least as
many words as the distances it is used for.  Then the latest earlier place is
the only one that can carry a loop: a nearer one would make the period shorter.
So a word follows one diagonal for each doubling of the distance, and a text of
n words takes n log n steps, even if it is one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.llm.buffers import text_slices


def _distances(names: np.ndarray) -> np.ndarray:
    """How far back each name was last seen, 0 if never."""
    again = np.flatnonzero((np.bincount(names) > 1)[names])
    order = again[np.argsort(names[again], kind="stable")]
    back = np.zeros(len(names), np.int64)
    same = names[order[1:]] == names[order[:-1]]
    back[order[1:][same]] = np.diff(order)[same]
    return back


def find_loops(words: np.ndarray, least_words: int = 24, least_periods: int = 3) -> np.ndarray:
    """Loops (start, length, period) in a row of word numbers, by start and period.

    A loop is a maximal stretch in which words ``period`` apart are equal,
    given with its smallest period, of ``least_words`` words and
    ``least_periods`` periods at least.  Several texts may stand in one row if
    a number that occurs nowhere else parts them.
    """
    if least_periods < 3 or least_words < 3:
        raise ValueError("loops shorter than three periods or three words are not found this way")
    names, size, low, found = words, 1, 0, [np.zeros((0, 3), np.int64)]
    first = 1 << (2 * least_words // 3).bit_length() - 1  # every loop is long enough to be seen with so many words
    while True:
        if size >= first:
            back = _distances(names)
            if not back.any():
                break
            at = np.flatnonzero((back > low) & (back <= size))
            period = back[at]
            turn = np.flatnonzero((np.diff(at) != 1) | (np.diff(period) != 0))
            begin, end = np.concatenate(([0], turn + 1)), np.concatenate((turn, [len(at) - 1]))
            if len(at):
                period = period[begin]
                start, stop = at[begin] - period, at[end] + size
                long = stop - start >= np.maximum(least_words, least_periods * period)
                found.append(np.stack([start, stop - start, period], axis=1)[long])
            low = size
        if len(names) <= size:
            break
        pairs = names[:-size].astype(np.int64) * (int(names.max()) + 1) + names[size:]
        names, size = pd.factorize(pairs)[0], 2 * size
    loops = np.concatenate(found)
    return loops[np.lexsort((loops[:, 2], loops[:, 0]))]


def _loops_of(least_words: int, least_periods: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            # one number of its own after every text
            names, known = pd.factorize(np.array([w for t in texts for w in t] + [None], object)[:-1])
            begin = np.cumsum(sizes + 1) - sizes - 1
            row = np.empty(len(names) + len(texts), np.int64)
            apart = np.zeros(len(row), bool)
            apart[begin + sizes] = True
            row[apart], row[~apart] = len(known) + np.arange(len(texts)), names
            loops = find_loops(row, least_words, least_periods)
            owner = np.searchsorted(begin, loops[:, 0], side="right") - 1
            loops[:, 0] -= begin[owner]
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            collapsed = []
            for words, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                if a < b:
                    over = np.zeros(len(words) + 1, np.int64)
                    np.add.at(over, loops[a:b, 0] + loops[a:b, 2], 1)
                    np.add.at(over, loops[a:b, 0] + loops[a:b, 1], -1)
                    words = compress(words, np.cumsum(over[:-1]) == 0)
                collapsed.append(b" ".join(words).decode())
            spans = pa.StructArray.from_arrays([pa.array(loops[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(collapsed, pa.string())],
                ["row", "n_words", "loops", "collapsed"])

    return run


def word_loops(docs: DataFrame, text_column: str = "text", least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Replace the text column with ``n_words``, the ``loops`` of the text (start,
    length, period; words count from 0) and the text ``collapsed``: its words
    joined by one space, each loop cut down to its first period.

    Words are runs without ASCII white space.  A null text has no words.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_column]).alias("row"), F.col(text_column).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, loops array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_loops_of(least_words, least_periods), schema).select("row.*", "n_words", "loops", "collapsed")


def strongest(loops: str) -> Column:
    """The loop with the most periods, the first of equals; null without loops."""
    more = lambda best, loop: loop["length"] * best["period"] > best["length"] * loop["period"]
    return F.aggregate(loops, F.get(loops, F.lit(0)), lambda best, loop: F.when(more(best, loop), loop).otherwise(best))


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of loops, the strongest one, and digests of all loops and of the collapsed text."""
    best = strongest("loops")
    listed = F.transform("loops", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return word_loops(docs).withColumn("best", best).select(
        "doc_id", F.size("loops").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
