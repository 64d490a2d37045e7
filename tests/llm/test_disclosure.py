"""Personal data against plain searches in Python. All names, numbers and addresses are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from lotledger.llm import disclosure as di

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = [int(d) for d in value if d in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plainly(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "")
            if passes(kind, m[0])]


def test_personal_data(spark):
    rng = random.Random(2)
    bits = ["a.b@c.d", "x@y", "@", ".", "..", "-", " ", "_", "%", "1.2.3.4", "256.1.1.1", "007.0.0.255", "+1 (555) 010-9999",
            "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "12", "é", "\U0001f600", "\n", "(", "mail.me@x-1.example.org", "7"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "1" * 50000, "a@" + "b." * 50000 + "c", "1 " * 60000, "+1" + "(" * 50000, "1." * 20000,
              "a@b.c " * 1500, "@" * 3000, "a.b@" * 9000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    for row in docs.select("text", di.personal_data(F.col("text")).alias("found")).collect():
        short = (row.text or "")[:60]
        assert [(s.kind, s.start, s.end) for s in row.found] == plainly(row.text), short
        assert all(row.text[s.start:s.end] == s.value for s in row.found)
    long = spark.createDataFrame([("a" * 300000,)], "text string")  # too long for a plain search
    assert long.select(di.personal_data(F.col("text")).alias("found")).first().found == []


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(7)
    common = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]

    def words(n):
        return " ".join(rng.choice(common) for _ in range(n))
    texts = [f"{words(30)} Zebulon wrote from zeb@mail.example.org {words(30)}" for _ in range(12)]
    texts += [f"{words(40)} ask zebulon, not zebulons {words(9)}"] + [f"wrote {words(60)} from me" for _ in range(300)]
    # Copies of one text: its rare words say nothing about the address there.
    texts += [f"rarely seen words {words(3)} copy@mail.example.org quokka"] * 9 + ["the quokka alone", None, ""]
    docs = spark.createDataFrame([(i // 2 if i > 330 else i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, _doc int")
    found = di.find_disclosures(spark, docs.drop("_doc"), "text_found")
    got = {r.text: (r.text_found, r.clean) for r in found.withColumn(
        "clean", di.sanitised(F.col("text"), F.col("text_found"))).collect()}
    assert found.count() == len(texts) and found.columns == ["doc_id", "text", "text_found"]
    for text in filter(None, texts):
        spans = got[text][0].terms
        assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"(?i)\bzebulon\b", text)]
    alone = next(t for t in texts if t and "ask zebulon" in t)
    assert got[alone][1] in (alone.replace("zebulon,", "[name],"), alone.replace("zebulon,", ","))
    assert got[texts[0]][1].count("[email]") == 1 and "zeb@" not in got[texts[0]][1] and got[None][1] is None
    empty = di.find_disclosures(spark, docs.where("doc_id < 0"))
    assert empty.count() == 0


def test_terms_beside_a_frequent_entity(spark):
    # However often an address occurs, and however few different words there are, the name beside it reveals it.
    rng = random.Random(3)
    common = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(60)]

    def words(n):
        return " ".join(rng.choice(common) for _ in range(n))
    texts = [f"{words(30)} Zebulon wrote from zeb@mail.example.org {words(30)}" for _ in range(150)]
    texts += [f"wrote {words(60)} from me" for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r.term for r in di.revealing_terms(spark, docs).collect()}
    assert terms == {"zebulon"}


def test_words_are_counted_before_they_meet_the_terms(spark):
    docs = spark.createDataFrame([("Anna met Bob. anna left",), ("bob and Anna",), ("nobody",), (None,)], "text string")
    found = di.texts_with(docs, spark.createDataFrame([("anna",), ("bob",), ("carl",)], "term string"))
    assert {tuple(r) for r in found.select("term", "texts").collect()} == {("anna", 2), ("bob", 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
