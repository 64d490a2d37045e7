"""Sanitisation of personal data, and of the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked. Each of their values is an entity to protect. A name, a
customer number or a nickname that keeps turning up beside one entity reveals
it even where the entity itself is masked. How much it reveals is estimated
from the corpus: the pointwise mutual information of term and entity, as a
share of the entity's information content. Terms that reveal nearly all of it
are removed; terms that reveal much are generalised to their kind.

Only terms near an entity are counted, so work grows with the entities and not
with pairs in a text. An entity that occurs in copies of one text only says
nothing about the words there and is left out.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import once
from lotledger.session import materialize

#: Order of the kinds in all lists.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Characters on each side of an entity that are its context.
NEAR_CHARS = 100
#: Different contexts in which a term must stand with an entity.
LEAST_CONTEXTS = 3
#: Shares of an entity's information from which a term is generalised, and removed.
GENERALISED_FROM, REMOVED_FROM = 0.9, 0.97

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and the looks behind keep long runs from being read again from every place in them.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for the pattern to be worth a search.
_HINTS = {"email": r"@[A-Za-z0-9-]+\.", "ip": PATTERNS["ip"], "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"[\p{L}\p{N}]+"
SPANS = "array<struct<kind:string,start:int,end:int,value:string,near:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"\A{_PART}(?:\.{_PART}){{3}}\z"),
            "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(8, 15)}[kind]


def _spans(text: Column, kind: str, pattern: Column) -> Column:
    """All matches with their places in characters and the text near them, from what lies between them."""
    def every(parts):
        return F.when(F.size(parts["found"]) > 0, F.sequence(F.lit(0), F.size(parts["found"]) - 1)).otherwise(
            F.array().cast("array<int>"))

    def with_starts(parts):
        # Only numbers are carried along: each step copies what it carries.
        def step(done, i):
            first = done["at"] + F.length(F.get(parts["between"], i))
            return F.struct((first + F.length(F.get(parts["found"], i))).alias("at"),
                            F.array_append(done["starts"], first).alias("starts"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.struct(parts["between"].alias("between"), parts["found"].alias("found"),
                        F.aggregate(every(parts), start, step, lambda done: done["starts"]).alias("starts"))

    def spans(parts):
        def span(i):
            first, value = F.get(parts["starts"], i), F.get(parts["found"], i)
            near = F.concat(F.right(F.get(parts["between"], i), F.lit(NEAR_CHARS)), F.lit(" "),
                            F.left(F.get(parts["between"], i + 1), F.lit(NEAR_CHARS)))
            return F.struct(F.lit(kind).alias("kind"), first.alias("start"), (first + F.length(value)).alias("end"),
                            value.alias("value"), near.alias("near"))
        return F.transform(every(parts), span)
    return once(once(F.struct(F.split(text, pattern, -1).alias("between"),
                                F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")), with_starts), spans)


def personal_data(text: Column) -> Column:
    """Checked entities of a text in the order of KINDS, then by place: kind, start, end, value and text near it."""
    text = F.coalesce(text, F.lit(""))

    def checked(kind):
        found = F.filter(_spans(text, kind, F.lit(PATTERNS[kind])), lambda span: _valid(kind, span["value"]))
        return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(SPANS))
    return F.concat(*[checked(kind) for kind in KINDS])


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def texts_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, texts): in how many texts each of the distinct ``terms`` stands.

    Words are counted before they meet the terms, so the join holds one row
    for each term and not one for each of its texts.
    """
    words = docs.select(F.explode(_words(F.col("text"))).alias("term"))
    return words.groupBy("term").agg(F.count("*").alias("texts")).join(terms, "term")


def revealing_terms(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(term, share): terms of the texts and the largest share of an entity's information that each reveals."""
    entities = docs.select(F.explode(personal_data(F.col("text"))).alias("e")).select("e.kind", "e.value", "e.near").distinct()
    entities = materialize(spark, entities, "entity-contexts")
    # The words at both ends of a context may be cut and are left out, with whatever is shorter than a name.
    terms = F.filter(_words(F.regexp_replace("near", rf"\A{_WORD}|{_WORD}\z", "")), lambda t: F.length(t) >= 3)
    pairs = entities.withColumn("term", F.explode(terms)).groupBy("kind", "value", "term").agg(F.count("*").alias("together"))
    contexts = entities.groupBy("kind", "value").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS)
    often = materialize(spark, pairs.where(F.col("together") >= LEAST_CONTEXTS).join(contexts, ["kind", "value"]),
                        "terms-near-entities")
    candidates = materialize(spark, often.select("term").distinct(), "candidate-terms")
    if candidates.isEmpty():
        return candidates.withColumn("share", F.lit(0.0))
    n = docs.count()
    information = -F.log(F.least(F.col("contexts") / F.lit(n), F.lit(0.5)))
    share = 1 + F.log(F.least(F.col("together") / F.col("texts"), F.lit(1.0))) / information
    return materialize(spark, often.join(texts_with(docs, candidates), "term").groupBy("term").agg(F.max(share).alias("share")).where(
        F.col("share") >= GENERALISED_FROM), "revealing-terms")


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))


def find_disclosures(spark: SparkSession, docs: DataFrame, column: str = "found") -> DataFrame:
    """``docs`` with a struct ``column``: ``base`` and ``terms``, the spans to hide, and ``removed``.

    Needs doc_id and text; other columns pass through, one named ``column`` is
    replaced. Spans have kind, start and end in characters, and value; they never
    overlap within a kind, and terms overlap no others. ``removed`` are the terms
    in the text that reveal too much to be generalised. A null text is empty.
    Rows may repeat or lack an id.
    """
    docs = docs.drop(column)
    terms = revealing_terms(spark, docs)
    held = docs.select("doc_id", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term").groupBy(
        F.col("doc_id").alias("_doc")).agg(F.collect_set("term").alias("_terms"), F.collect_set(
            F.when(F.col("share") >= REMOVED_FROM, F.col("term"))).alias("_removed")) if not terms.isEmpty() else None
    none = F.array().cast("array<string>")
    if held is None:
        marked = docs.withColumns({"_terms": none, "_removed": none})
    else:
        held = materialize(spark, held, "terms-by-text")
        marked = docs.join(held, docs["doc_id"].eqNullSafe(held["_doc"]), "left").drop("_doc")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    # A generator evaluates the search once, however often its result is used.
    marked = marked.withColumn("_base", F.explode(F.array(personal_data(F.col("text")))))
    near = F.when(F.size("_terms") > 0, F.filter(_spans(F.coalesce("text", F.lit("")), TERM, pattern),
                                                 lambda span: _apart(span, F.col("_base")))).otherwise(F.array().cast(SPANS))
    found = F.struct(F.col("_base").alias("base"), near.alias("terms"), F.coalesce("_removed", none).alias("removed"))
    return marked.withColumn(column, found).drop("_base", "_terms", "_removed")


def sanitised(text: Column, found: Column) -> Column:
    """The text with entities replaced by their kind, and revealing terms removed or generalised.

    Where entities of two kinds overlap, the one that starts first is replaced.
    """
    def general(span):
        return (F.when(span["kind"] != TERM, F.concat(F.lit("["), span["kind"], F.lit("]")))
                .when(F.array_contains(found["removed"], F.lower(span["value"])), F.lit(""))
                .when(span["value"].rlike("[0-9]"), F.lit("[number]")).otherwise(F.lit("[name]")))
    ordered = F.array_sort(F.transform(F.concat(found["base"], found["terms"]), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), general(span).alias("new"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done, span):
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), span["new"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.array_append(done["parts"], part).alias("parts"))).otherwise(done)
    return F.coalesce(F.aggregate(ordered, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))), text)
