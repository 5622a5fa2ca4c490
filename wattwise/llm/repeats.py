"""Passages that occur more than once in a corpus, byte for byte.

A suffix array of the whole corpus would sort every position.  It is enough to
sort one position for each stretch: the anchor, which is the smallest hashed
``GRAM`` bytes in a window of the length sought.  Equal windows have equal
anchors, so copies meet under their anchor wherever they lie.

Neighbourhoods that are equal as a whole are counted, not compared.  Under an
anchor with several different neighbourhoods, the texts from the anchor on are
sorted, the common prefixes of neighbours give the tree of prefix intervals, and
a stack scan visits them.  An interval whose members go on differently to the
left splits into maximal repeats, each with all its occurrences.  Under a very
common anchor, neighbourhoods are cut into parts with longer anchors, until few
enough are left to be sorted together.

A quotation of a few sentences may have fewer bytes than the length removed.
Passages of ``PASSAGE`` words that several documents share are therefore found
too, by anchors of ``PHRASE`` words.  They are counted and stay in the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.buffers import mix, prefix_hash, span_hash, text_bytes, text_slices, words
from wattwise.llm.frames import read_table, stored

LENGTH, GRAM = 400, 32
PASSAGE, PHRASE = 51, 16  # in words
SLICE = 1 << 19  # bytes of text worked on at a time; a worker needs some hundred times as much memory
COMPARED = 256  # different neighbourhoods of one anchor that are sorted together; more get longer anchors first
COMPARED_WORDS = 64 * COMPARED  # the same for words, whose windows are only hashed; more are matched over all tasks
COMMON, DEALT = 10_000, 64  # areas of an anchor that is dealt to several tasks, and to how many
WIDTHS = (48, 6, 1)  # windows that share a longer anchor; a window by itself is its own anchor, which settles the rest


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row, from block-wise running minima."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchors(grams: np.ndarray, at: np.ndarray, length: int, gram: int):
    """Runs of windows of ``length`` bytes (or words) that share an anchor: the
    text's number, first and last start (in the buffer), anchor's place and hash.
    ``grams`` has the hash of every ``gram`` bytes, ``at`` the places where texts begin."""
    none, size = np.zeros(0, np.int64), len(grams) + gram - 1
    if size < length:
        return none, none, none, none, none.astype(np.uint64)
    place = np.arange(len(grams))
    bits = np.uint64(max(1, size.bit_length()))
    least = _window_minimum((grams >> bits << bits) | place.astype(np.uint64), length - gram + 1)
    spot = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(spot))
    text = np.searchsorted(at, start, side="right") - 1
    inside = start + length <= at[text + 1]
    start, spot, text = start[inside], spot[inside], text[inside]
    head = np.flatnonzero(np.concatenate((np.ones(min(1, len(start)), bool), (spot[1:] != spot[:-1]) | (text[1:] != text[:-1]))))
    last = np.concatenate((head[1:], [len(start)]))[: len(head)] - 1
    return text[head], start[head], start[last], spot[head], grams[spot[head]]


def _neighbourhoods(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE):
            raw, at = text_bytes(batch.column("text"))
            found = [[] for _ in range(6)]
            step = max(8 * SLICE, 2 * length)
            for low in range(0, max(1, len(raw)), step):  # a longer text is cut; its pieces overlap by a window
                part = raw[low : low + step + length - 1]
                place = np.arange(max(0, len(part) - gram + 1))
                grams = span_hash(prefix_hash(part), place, place + gram)
                text, first, last, spot, gram_hash = anchors(grams, np.clip(at - low, 0, len(part)), length, gram)
                data = part.tobytes()
                digest = [xxhash.xxh3_128_digest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                for column, values in zip(found, (text, first + low - at[text], last - first + 1, spot - first, gram_hash.view(np.int64), digest), strict=True):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(found[0], pa.int64())), pa.array(found[1], pa.int64()), pa.array(found[2], pa.int32()),
                pa.array(found[3], pa.int32()), pa.array(found[4], pa.int64()), pa.array(found[5], pa.binary())],
                ["row", "first", "starts", "lead", "anchor", "digest"])

    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # equal up to low, different before high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def maximal_repeats(texts: list[tuple[bytes, int]], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Groups (left, right, members) of texts around one anchor, given as
    (bytes, anchor's place): the members agree in ``left`` bytes before the
    anchor and ``right`` bytes from it on, ``length`` or more together, and in
    no more on either side."""
    after = [t[p:] for t, p in texts]
    before = [t[:p][::-1] for t, p in texts]
    order = sorted(range(len(texts)), key=after.__getitem__)
    shared = [_common(after[a], after[b]) for a, b in zip(order, order[1:])] + [-1]

    def by_left(right: int, low: int, high: int):
        members = sorted(order[low : high + 1], key=before.__getitem__)
        lefts = [_common(before[a], before[b]) for a, b in zip(members, members[1:])] + [-1]
        yield from ((left, right, members[i : j + 1]) for left, i, j in intervals(lefts) if left + right >= length)

    for right, low, high in intervals(shared):
        yield from by_left(right, low, high)


def intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """The tree of common-prefix intervals (prefix, first, last), from the
    prefixes that neighbours in sorted order share, by a scan with a stack."""
    stack: list[tuple[int, int]] = []
    for i, now in enumerate(shared):
        start = i
        while stack and stack[-1][0] > now:
            prefix, start = stack.pop()
            yield prefix, start, i
        if now >= 0 and (not stack or stack[-1][0] < now):
            stack.append((now, start))


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; equal windows of a group become spans of its rows."""
        anchor, group = None, []

        def spans():
            out = []
            for left, right, members in maximal_repeats([(g[1], g[2]) for g in group], length):
                out += [(group[m][0], group[m][3] + group[m][2] - left, left + right) for m in members if group[m][4] == 1]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(3)], ["row", "start", "size"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "row", "bytes", "lead", "first", "copies")]
            for at, *rest in zip(*columns, strict=True):
                if group and at != anchor:
                    yield spans()
                    group = []
                anchor = at
                group.append(rest)
        if group:
            yield spans()

    return run


def _parts(length: int, width: int):
    """Cut neighbourhoods into parts of ``width`` windows or fewer, by the number
    of bytes that a window has before the anchor.  A part's own anchor is all
    that its windows have in common, so equal windows meet again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes", SLICE // 8):
            out = []
            for row, data, first, lead, copies in zip(*(batch.column(c).to_pylist() for c in ("row", "bytes", "first", "lead", "copies")), strict=True):
                least = lead - (len(data) - length)
                for low in range(least // width * width, lead + 1, width):
                    a, b = max(least, low), min(lead, low + width - 1)
                    anchor = xxhash.xxh3_64_digest(data[lead - low : lead + length - (low + width - 1)], seed=low)
                    out.append((row, first, first + lead - b, b - a + 1, b, copies, int.from_bytes(anchor, "little", signed=True),
                                xxhash.xxh3_128_digest(data[lead - b : lead - a + length])))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)],
                                             ["row", "home", "first", "starts", "lead", "copies", "anchor", "digest"])

    return run


def _meeting(areas: DataFrame, test: str, name: str) -> DataFrame:
    """The ``areas`` whose anchor passes the ``test``.  Most anchors occur once, so most areas match nothing."""
    parts = F.when(F.count("*") > COMMON, DEALT).otherwise(1)
    met = stored(areas.groupBy("anchor").agg(F.expr(test).alias("met"), parts.alias("parts")).where("met").drop("met"), "anchors")
    common = F.broadcast(met.where("parts > 1"))
    dealt = areas.join(common, "anchor", "left").withColumn("part", F.expr("pmod(xxhash64(row, first), coalesce(parts, 1))"))
    every = met.select("anchor", F.expr("explode(sequence(0L, parts - 1L))").alias("part"))
    return stored(dealt.join(every, ["anchor", "part"], "left_semi").select(areas.columns), name)


def _sorted_out(areas: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the ``areas`` that are equal as a whole, and one area of every
    kind under the anchors where areas differ, still to be compared."""
    kinds = stored(areas.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("row", "home", "first", "starts", "lead")).alias("one")), "kinds")
    size = (F.col("starts") + length - 1).cast("long")
    twice = kinds.where("copies > 1").select("anchor", "digest")
    whole = areas.join(twice, ["anchor", "digest"], "left_semi").select("row", F.col("first").alias("start"), size.alias("size"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 AND least = 1")
    return whole, kinds.join(several, "anchor").select("anchor", "copies", "kinds", "one.*").withColumn("size", size)


def _with_bytes(areas: DataFrame, held: DataFrame) -> DataFrame:
    """Add the ``bytes`` of the areas; ``held`` has those of each (row, home)."""
    return stored(areas.join(held, ["row", "home"]).withColumn("bytes", F.substring(
        "held", (F.col("first") - F.col("home") + 1).cast("int"), F.col("size").cast("int"))).drop("held", "home", "size"), "compared")


def _compared(taken: DataFrame, length: int, compared: int) -> tuple[DataFrame, DataFrame]:
    """Spans that have equal windows under one anchor, and the areas under
    anchors with more than ``compared`` kinds, still to be matched."""
    few = taken.where(F.col("kinds") <= compared).repartition("anchor").sortWithinPartitions("anchor")
    part = few.select("anchor", "row", "bytes", "lead", "first", "copies").mapInArrow(_compare(length), "row long, start long, size long")
    return part, taken.where(F.col("kinds") > compared)


def _named_words(raw: np.ndarray, at: np.ndarray):
    """Start, end and hash of every word, and the number of each text's first word (one more entry closes the last)."""
    start, end, text = words(raw, at)
    names, low = np.zeros(len(start), np.uint64), 0
    while low < len(start):  # a long text is hashed in pieces
        high = max(low + 1, int(np.searchsorted(end, start[low] + 8 * SLICE, side="right")))
        sums = prefix_hash(raw[start[low] : end[high - 1]])
        names[low:high] = span_hash(sums, start[low:high] - start[low], end[low:high] - start[low])
        low = high
    return start, end, names, np.searchsorted(text, np.arange(len(at)))


def _window_names(names: np.ndarray, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    """A hash for the words of every window."""
    data = names.tobytes()
    found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip((8 * first).tolist(), (8 * stop).tolist(), strict=True)]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def _word_areas(length: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE):
            raw, at = text_bytes(batch.column("text"))
            start, end, names, begin = _named_words(raw, at)
            phrases = np.zeros(max(0, len(names) - phrase + 1), np.uint64)
            for k in range(phrase):
                phrases = mix(phrases * np.uint64(3) + names[k : k + len(phrases)])
            text, first, last, _, anchor = anchors(phrases, begin, length, phrase)
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(text)), pa.array(start[first] - at[text]), pa.array(end[last + length - 1] - start[first]),
                pa.array(first - begin[text]), pa.array((last - first + 1).astype(np.int32)), pa.array(anchor.view(np.int64)),
                _window_names(names, first, last + length)], ["row", "first", "size", "word", "starts", "anchor", "digest"])

    return run


def _word_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Every window of the areas, with its place in the area."""
    _, _, names, begin = _named_words(*text_bytes(batch.column("bytes")))
    n = np.maximum(np.diff(begin) - length + 1, 0)
    area = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(area)) - (np.cumsum(n) - n)[area]
    first = begin[area] + place
    kept = [batch.column(c).take(pa.array(area)) for c in ("anchor", "digest", "low", "high")]
    return pa.RecordBatch.from_arrays([*kept, pa.array(place), _window_names(names, first, first + length)],
                                      ["anchor", "digest", "low", "high", "place", "window"])


def _all_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes", SLICE):
            yield _word_windows(batch, length)

    return run


def _met_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; windows that another row has too."""
        def met(found: pa.RecordBatch) -> pa.RecordBatch:
            anchor, low, high, window = (found.column(c).to_numpy() for c in ("anchor", "low", "high", "window"))
            order = np.lexsort((window, anchor))
            new = np.concatenate((np.ones(min(1, len(order)), bool), (np.diff(anchor[order]) != 0) | (np.diff(window[order]) != 0)))
            head, group = np.flatnonzero(new), np.cumsum(new) - 1
            several = np.minimum.reduceat(low[order], head) < np.maximum.reduceat(high[order], head) if len(head) else new
            kept = order[several[group]]
            return found.take(pa.array(kept[low[kept] == high[kept]])).select(["anchor", "digest", "place"])

        rest = None
        for batch in text_slices(batches, "bytes", SLICE):
            found = _word_windows(batch, length)
            found = found if rest is None else pa.concat_batches([rest, found])
            cut = int(np.searchsorted(found.column("anchor").to_numpy(), found.column("anchor")[-1].as_py()))
            yield met(found.slice(0, cut))
            rest = found.slice(cut)  # the last anchor may go on in the next batch
        if rest is not None:
            yield met(rest)

    return run


def _word_kinds(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Areas of words under anchors that several rows have, and their kinds with
    the smallest (``low``) and largest (``high``) row that has them."""
    areas = _meeting(texts.mapInArrow(
        _word_areas(length, min(PHRASE, length)), "row long, first long, size long, word long, starts int, anchor long, digest long"),
        "min(row) < max(row)", "word_areas")
    return areas, stored(areas.groupBy("anchor", "digest").agg(
        F.min("row").alias("low"), F.max("row").alias("high"), F.min(F.struct("row", "first", "size", "starts")).alias("one")), "word_kinds")


def _shared_words(areas: DataFrame, kinds: DataFrame, taken: DataFrame, length: int, compared: int) -> DataFrame:
    """Spans (row, start, size), in words, of the areas' windows that another row has too."""
    taken = taken.select("anchor", "digest", "low", "high", "bytes", "kinds")
    few = taken.where(F.col("kinds") <= compared).drop("kinds").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _met_windows(length), "anchor long, digest long, place long")
    windows = taken.where(F.col("kinds") > compared).drop("kinds").mapInArrow(
        _all_windows(length), "anchor long, digest long, low long, high long, place long, window long")
    met = windows.groupBy("anchor", "window").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
    many = windows.where("low = high").join(met, ["anchor", "window"], "left_semi").select("anchor", "digest", "place")
    whole = kinds.where("low < high").select("anchor", "digest", F.lit(0).cast("long").alias("place"), F.col("one.starts").alias("n"))
    return areas.join(whole.unionAll(few.unionAll(many).withColumn("n", F.lit(1))), ["anchor", "digest"]).select(
        "row", (F.col("word") + F.col("place")).alias("start"), (F.col("n") + length - 1).cast("long").alias("size"))


def _repeats(texts: DataFrame, length: int, gram: int, compared: int, passage: int | None = None, compared_words: int = COMPARED_WORDS) -> tuple[DataFrame, DataFrame | None]:
    """Repeated spans in bytes, and shared passages in words if asked for; both take their bytes from one join with the texts."""
    areas = _meeting(stored(texts.mapInArrow(
        _neighbourhoods(length, gram), "row long, first long, starts int, lead int, anchor long, digest binary"), "areas"), "count(*) > 1", "met_areas")
    areas = areas.withColumns({"home": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")})
    held = texts.select("row", F.lit(0).cast("long").alias("home"), F.encode("text", "UTF-8").alias("held"))
    spans, differing = _sorted_out(areas, length)
    if passage is None:
        taken, passages = _with_bytes(differing, held), None
    else:
        word_areas, kinds = _word_kinds(texts, passage)
        several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.bool_or(F.expr("low = high")).alias("single")).where("single")
        wanted = kinds.join(several, "anchor").select(
            "anchor", "digest", "low", "high", "kinds", "one.row", "one.first", "one.size", F.lit(0).cast("long").alias("home"))
        taken = _with_bytes(differing.unionByName(wanted, allowMissingColumns=True), held)
        passages = _shared_words(word_areas, kinds, taken.where("digest IS NOT NULL"), passage, compared_words)
        taken = taken.where("digest IS NULL")
    part, many = _compared(taken, length, compared)
    spans = spans.unionAll(part)
    for width in WIDTHS:
        if many.isEmpty():
            break
        areas = stored(many.select("row", "bytes", "first", "lead", "copies").mapInArrow(
            _parts(length, width), "row long, home long, first long, starts int, lead int, copies long, anchor long, digest binary"), "areas")
        held = many.select("row", F.col("first").alias("home"), F.col("bytes").alias("held"))
        whole, differing = _sorted_out(areas, length)
        part, many = _compared(_with_bytes(differing, held), length, compared)
        spans = spans.unionAll(whole).unionAll(part)
    return spans, passages


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, compared: int = COMPARED) -> DataFrame:
    """Spans (row, start, size), in bytes, that cover every byte of ``texts``
    (row, a unique number, and text) which lies in ``length`` bytes that also
    start elsewhere.  Spans may overlap.  Null texts have none."""
    return _repeats(texts, length, gram, compared)[0]


def _runs(spans: list[dict] | None) -> list[list[int]]:
    """Start and end of what the spans cover; those that touch are one run."""
    runs = []
    for start, size in sorted((s["start"], s["size"]) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + size)
        else:
            runs.append([start, start + size])
    return runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        raw, at = text_bytes(batch.column("text"))
        data, out = raw.tobytes(), []
        for i, (spans, passages) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("passages").to_pylist(), strict=True)):
            text, runs, shared = data[at[i] : at[i + 1]], _runs(spans), _runs(passages)
            edges = [0, *(e for run in runs for e in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept, len(shared), sum(b - a for a, b in shared)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], [
            "id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "n_shared_passages", "n_shared_words"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text",
                   passage: int | None = None, compared_words: int = COMPARED_WORDS) -> DataFrame:
    """Remove every byte in ``length`` bytes that also start elsewhere in the
    corpus, in the same document or another: id, n_bytes, n_removed, n_spans
    (runs removed), kept_sha256 and the bytes ``kept``.

    All copies go, the first too.  Matches never cross documents.  A null text
    is empty.  Rows with the same id are documents of their own.

    With ``passage``, n_shared_words counts the words of the whole text that lie
    in so many words in a row which another document has too, whatever white
    space is between them, and n_shared_passages the runs of such words.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    ids = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if docs.select(F.count(id_column) == F.count("*"), F.count_distinct(id_column) == F.count("*")).first() == (True, True) and kind == "bigint":
        texts = ids.withColumn("row", F.col("id"))
    else:
        texts = stored(ids.withColumn("row", F.monotonically_increasing_id()), "numbered")
    spans, passages = _repeats(texts.select("row", "text"), length, GRAM, COMPARED, passage, compared_words)
    spans = spans.withColumn("in_words", F.lit(False))
    if passages is not None:
        spans = spans.unionAll(passages.withColumn("in_words", F.lit(True)))
    span = F.struct("start", "size")
    spans = spans.groupBy("row").agg(F.collect_set(F.when(~F.col("in_words"), span)).alias("spans"),
                                     F.collect_set(F.when(F.col("in_words"), span)).alias("passages"))
    cut = texts.join(spans, "row", "left").select("id", "text", "spans", "passages").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, "
              "n_shared_passages long, n_shared_words long").withColumnRenamed("id", id_column)
    return cut if passage is not None else cut.drop("n_shared_passages", "n_shared_words")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur
    elsewhere, and how much of it lies in passages of more than 50 words that other documents have."""
    return remove_repeats(read_table(spark, root, "documents"), passage=PASSAGE).drop("kept")
