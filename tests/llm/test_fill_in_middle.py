"""Fill-in-the-middle texts against plain Python. All texts are made up for the test."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chaffsieve.llm.fill_in_middle import fill_in_middle, rearranged_documents, restored


def expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by cutting a list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, rest, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or rest % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    spm = order % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def made_rows():
    rng = random.Random(8)
    parts = ["word", "Don't", "é", "\n", "\r\n", "😀", "<", "<P", "S>", "12", " ", " ", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(300)]
    texts += [None, "", "a", "<", "<M>", "with <P> inside", "<p>lower</p>", "long text, " * 100_000, "x" * 1_000_000]
    return [(None if i == 9 else i, t) for i, t in enumerate(texts)] + [(0, texts[0])] * 2


def test_equals_plain_python_and_comes_back(spark):
    rows = made_rows()
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    columns = ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert got.columns == columns
    assert Counter(map(tuple, got.collect())) == Counter((d, t, *expected(d, t)) for d, t in rows)
    assert {form for _, form, *_ in (expected(d, t) for d, t in rows)} == {"plain", "psm", "spm"}
    assert got.filter(~restored(F.col("output"), F.col("form")).eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0


def test_clashing_columns_and_empty_tables(spark):
    rows = [(1, "one two three", "keep", "mine", 5, "row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, Form string, n int, `row` string")
    got = fill_in_middle(docs)
    assert got.columns == ["doc_id", "text", "cut", "row", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert tuple(got.first()) == (1, "one two three", "keep", "row", *expected(1, "one two three"))
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_whole_tables(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()

    def sha256(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    want = Counter((r.doc_id, *(e := expected(*r))[:4], sha256(e[4]), sha256(r.text)) for r in rows)
    assert Counter(map(tuple, rearranged_documents(spark, odd_dir).collect())) == want
