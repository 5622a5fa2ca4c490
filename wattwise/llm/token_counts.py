"""Token counts of documents and of their sections.

A document is encoded once, as a whole.  The tokens' character spans are then
joined with the spans of its sections, so section counts add up to the
document's own count, which encoding each section by itself would not do.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.buffers import text_slices
from wattwise.llm.frames import read_table

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space than the split pattern can take.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")

_encoders: dict[bytes, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and the bytes that each id stands for."""
    if ranks not in _encoders:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            sizes[rank] = len(token)
        _encoders[ranks] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes
    return _encoders[ranks]


def _ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text.  A long run of white space is one piece, but for its
    last character where something follows, which may belong to the next word."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def _count(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoder(ranks)
        for batch in text_slices(batches):
            row, names, counts = [], [], []
            sections = batch.column("sections").to_pylist()
            for i, text in enumerate(batch.column("text").to_pylist()):
                text, parts = text or "", sections[i] or []
                length = sizes[_ids(encoding, text)]
                # the character that holds each token's middle byte
                middle = np.cumsum(length) - length + (length - 1) // 2
                if not text.isascii():
                    starts = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
                    middle = np.cumsum(starts)[middle] - 1
                bounds = np.searchsorted(middle, np.array([(p["start"], p["end"]) for p in parts], np.int64).reshape(-1, 2))
                found = (bounds[:, 1] - bounds[:, 0]).tolist()
                rest = len(length) - sum(found)
                row += [i] * len(parts)
                names += [p["name"] for p in parts]
                counts += found
                if rest or not parts:
                    row.append(i), names.append(None), counts.append(rest)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row, pa.int64())), pa.array(names, pa.string()), pa.array(counts, pa.int64())],
                ["id", "section", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, ranks: str, sections: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, section, n_tokens) for every section of every document.

    ``ranks`` is the path of a rank file.  ``sections`` is an array of structs
    (name, start, end): characters from start up to end, in order, without
    overlaps.  A token that crosses a boundary belongs to the section that
    holds its middle byte (of two, the first).  Tokens outside all sections
    count for the section null, which a document without sections has too.
    """
    with open(ranks, "rb") as f:
        content = f.read()
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), sections.alias("sections")).mapInArrow(
        _count(content), f"id {kind}, section string, n_tokens long").withColumnRenamed("id", id_column)


def title_and_body(text: str) -> Column:
    """The first line, with its line end, and what follows it."""
    size = F.coalesce(F.length(text), F.lit(0))
    cut = F.coalesce(F.nullif(F.locate("\n", F.col(text)), F.lit(0)), size)
    part = lambda name, start, end: F.struct(F.lit(name).alias("name"), start.cast("long").alias("start"), end.cast("long").alias("end"))
    return F.array(part("title", F.lit(0), cut), part("body", cut, size))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens in the title line and in the body of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, root, "documents"), ranks, title_and_body("text"))
