"""Section counts against token spans taken one by one, and whole counts."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattwise.llm.token_counts import _encoder, _ids, count_tokens, run_token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["Ærlig talt\n\n  漢字 and 🙂🙂 more\r\n", "", None, "one", "aaaa bbbb   cccc\n" * 300, "<|endoftext|> x\x00"]


def test_sections(spark):
    with open(RANKS, "rb") as f:
        encoding, _ = _encoder(f.read())
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS id", "'y' AS sections")
    spans = [("a", 0, 2), ("b", 2, 9), ("c", 12, 17)]
    column = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(s).alias("start"), F.lit(e).alias("end")) for n, s, e in spans])
    found = {(r.doc_id, r.section): r.n_tokens for r in count_tokens(docs, RANKS, column).collect()}
    for i, text in enumerate(TEXTS):
        chars = [k for k, c in enumerate(text or "") for _ in c.encode()]  # the character of each byte
        want, at = Counter(), 0
        for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text or "")):
            middle = chars[at + (len(token) - 1) // 2]
            want[next((n for n, s, e in spans if s <= middle < e), None)] += 1
            at += len(token)
        assert all(found.get((i, n), 0) == want[n] for n in ("a", "b", "c", None))
    assert count_tokens(docs.limit(0), RANKS, column).count() == 0


def test_documents_add_up(spark, small_root):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = defaultdict(int)
    for r in run_token_counts(spark, small_root).collect():
        total[r.doc_id] += r.n_tokens
    for r in spark.read.parquet(os.path.join(small_root, "documents.parquet")).collect():
        assert total[r.doc_id] == len(whole.encode(r.text or "", add_special_tokens=False).ids)


def test_long_runs_of_white_space():
    with open(RANKS, "rb") as f:
        encoding, sizes = _encoder(f.read())
    whole = Tokenizer.from_file(RANKS.replace("tiktoken", "json"))
    for text in (" " * 3000, "a" + "\n" * 2000 + "b", "a" + " \n" * 2000 + " b\u2003" + "\t" * 1500, "\x1c".join([" " * 1200] * 3) + "\n.", "x" + " " * 999 + "y"):
        assert _ids(encoding, text) == whole.encode(text, add_special_tokens=False).ids
    assert sizes[_ids(encoding, " " * 5_000_000 + "end")].sum() == 5_000_003
