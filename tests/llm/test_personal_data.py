"""Fixed patterns against the plain expressions, and the field on held-out sentences.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

from wattwise.llm.personal_data import default_weights, find_personal_data, find_spans, fixed_spans, luhn, made_examples, run_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP, CARD, PHONE = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return ([(0, *m.span()) for m in re.finditer(EMAIL, text)]
            + [(1, *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
            + [(2, *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [(3, *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15])


def test_fixed_patterns():
    pick = random.Random(5)
    parts = ["a", "b.c", "@", "x@y.zz", ".", "-", "_", "+", "1", "23", "255", "0001", " ", "(", ")", "4111 1111 1111 1111", "é", "+1 (555) 010-9999", "1.2.3.4", "\n"]
    for _ in range(20000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 14)))
        assert fixed_spans(text) == plain(text), text
    assert fixed_spans("1" * 300_000 + "a" * 300_000 + "@") == []


def test_field_on_held_out_sentences():
    right = wrong = missed = 0
    for text, marked in made_examples(1000, seed=9):
        found = {s for group in find_spans(text, default_weights()) for s in group}
        right += len(found & set(marked))
        wrong += len(found - set(marked))
        missed += len(set(marked) - found)
    assert right > 0.93 * (right + missed) and right > 0.95 * (right + wrong)


def test_odd_rows(spark):
    texts = ["me@site.example.org, call (555) 010-1234 now", "", None, "nothing here 2024-01-01", "x" * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS fixed", "2 AS row")
    rows = {r.row.doc_id: r for r in find_personal_data(docs).collect()}
    assert rows[0].masked_text == "[EMAIL], call [PHONE] now" and rows[0].row.fixed == 1
    assert all(rows[i].masked_text == texts[i] and not rows[i].fixed and not rows[i].added for i in range(1, 5))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_documents(spark, root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows, added = run_personal_data(spark, root).collect(), 0
    for r in rows:
        want = plain(texts[r.doc_id] or "")
        names = [f"{('email', 'ip', 'card', 'phone')[k]}:{s}:{e}" for k, s, e in want]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(filter(None, r.spans.split(","))) >= set(names) and r.n_email == sum(k == 0 for k, _, _ in want)
        added += r.n_added
    assert len(rows) == len(texts) and added <= 0.05 * sum(r.spans.count(":") / 2 for r in rows)
