"""Quality counts against a plain Python version, and verdicts against labels."""

import os
import re
from collections import Counter

from wattwise.llm.quality import apply_quality_rules, run_quality_rules

ODD = [None, "", " \n\t ", "one", "a b c a b c", "x\n\nx\nx \n x", "a a a a", "   wide", "é\nb | c <d>", "a b c d " * 30,
       "w " * 5000 + "end", " lead trail\x0b\x0c"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def check(rows, texts):
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_odd_rows(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").selectExpr("*", "1 AS lines", "'x' AS id")
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == len(ODD)
    check(rows, ODD)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_lines_are_removed(spark):
    good = "This line holds a sentence that anybody may read and keep.\n" * 1
    body = "".join(good.replace("sentence", f"sentence {i} about thing {i * 7}") for i in range(9))
    text = body + "Home | News | Sport | About\nWe use cookies. Accept cookies?\nBUY!! NOW!! TODAY!!"
    row = apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == body.rstrip("\n") and row.n_lines_removed == 3


def test_menus_with_an_item_a_line_go(spark):
    """Made-up texts: a menu alone, a menu before prose, and verse, headings and lists that stay."""
    menu = "\n".join(["Home", "Our products", "Contact", "About us", "Press and news"] * 12)
    prose = "\n".join(f"Heading {i}\n{' '.join(f'word{i}{c}' for c in 'abcdefgh')}." for i in range(9))
    verse = "\n".join(" ".join(f"verse{i}{c}" for c in "abcdef") for i in range(9)) + "\nTea\nMilk\nBread\nSalt"
    unspaced = "\n".join(["春眠不觉晓", "处处闻啼鸟", "夜来风雨声", "花落知多少"] * 3)
    texts = {1: menu, 2: menu[:45] + "\n\n" + prose, 3: verse, 4: prose, 5: unspaced}
    rows = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert not rows[1].kept and rows[1].clean_text == "" and rows[1].n_lines_removed == 60
    assert rows[2].n_lines_removed == 5 and rows[2].kept and rows[2].clean_text == "\n" + prose
    assert all(rows[k].clean_text == texts[k] for k in (3, 4, 5)) and rows[3].kept and rows[4].kept


def test_documents_and_labels(spark, root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    rows = run_quality_rules(spark, root).collect()
    check(rows, texts)
    kept = {r.doc_id: r.kept for r in rows}
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).collect()
    long = [x for x in labels if len(texts[x.doc_id].split()) >= 60]
    assert sum(kept[x.doc_id] == bool(x.quality) for x in long) > 0.97 * len(long)
