"""Personal data against regular expressions applied one match after another. All data is made up for the test."""

import random
import re

from chaffsieve.llm import personal

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s[2] for s in sorted(spans))


def made_texts():
    rng = random.Random(5)
    pieces = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0255.1.1.1", "4111 1111-1111 1111",
              "4111111111111111", "4111111111111112", "79927398713", "+1 (555) 010-9999", "+49", "+123456789012345678", " ",
              "\n", "é", "𝒳", "-", ".", "+", "@", "word", "7", "12 34", "_", "%"]
    texts = ["".join(rng.choice(pieces) + rng.choice(("", " ", " ")) for _ in range(rng.randrange(1, 14))) for _ in range(500)]
    return [*texts, None, "", "1" * 50_000, "1 2 " * 20_000, "a." * 50_000, "x@y.z " * 2_000]


def test_formats_match_the_plain_rules(spark):
    rows = list(enumerate(made_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal.find_personal_data(docs).select("doc_id", personal.written("known").alias("s")).collect()}
    for doc_id, text in rows:
        assert got[doc_id] == expected(text), (text or "")[:200]


def test_context_finds_an_unknown_format(spark):
    rows = [(i, f"please write to contact-address person{i}123456@mail.example today") for i in range(30)]
    rows += [(100, "please write to contact-address id_99887766 tomorrow"), (101, "order number 99887755 shipped"), (102, None)]
    rows += [(103 + i, f"invoice {i}7654321 paid") for i in range(5)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    more = {r.doc_id: r.s for r in found.filter("size(spans) > size(known)").select(
        "doc_id", personal.written("spans").alias("s")).collect()}
    assert more == {100: "id:32:43"}


def test_empty_table(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string, known int")).count() == 0


def found_values(spark, texts):
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {(r.doc_id, r.s.value) for r in found.selectExpr("doc_id", "explode(spans) s").filter("s.kind = 'id'").collect()}


def test_words_around_whole_seeds_find_any_token(spark):
    texts = [f"mailbox: p{chr(97 + i)}@mail.example thanks" for i in range(26)]
    texts += [f"hotline +1 (0{i}) 555-77{i} anytime" for i in range(10, 36)]
    texts += ["we saw mailbox: (jdoe), there", "a hotline extension-12 was open", "the mailbox was open", None]
    assert found_values(spark, texts) == {(52, "jdoe"), (53, "extension-12")}


def test_found_identifiers_open_new_contexts(spark):
    names = ["jdoe", "asmith", "bwayne"]
    texts = [f"mailbox: p{i}@mail.example thanks" for i in range(80)] + [f"see mailbox: {n} there" for n in names]
    texts += [f"nickname {n} x{i}" for i, n in enumerate(names * 7)]
    # too few occurrences in trusted contexts: the names above are ordinary words there
    assert found_values(spark, texts) == {(80 + i, n) for i, n in enumerate(names)}
    texts = texts[:83] + [f"nickname {n} x{i}" for i, n in enumerate(names)]
    assert found_values(spark, texts) == {(80 + i, n) for i, n in enumerate(names * 2)}


def test_contexts_with_many_other_numbers_are_not_trusted(spark):
    texts = [f"number p{i}123456@mail.example x{i}" for i in range(70)] + [f"number 77{i}4455 y{i}" for i in range(30)]
    assert found_values(spark, texts) == set()
