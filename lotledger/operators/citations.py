"""Citation counts from captured citation search pages.

Each product gets search keys (vendor and code as the search site writes
them) and a vendor match mode. The newest capture of each search is parsed
once; matching its hits against the product and checking that exactly one
hit matches are higher-order functions over the parsed hits array, so a
product's count is resolved within its row, after one equi-join of products
to pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger import rules as R
from lotledger.functions.text import int_text, rstrip_chars
from lotledger.operators import captures
from lotledger.operators.normalize import drop_first
from lotledger.operators.pages import parse_search_pages
from lotledger.operators.quality import enforce_rules

CST = "Cell Signaling Technology"


def distinct_products(samples: DataFrame) -> DataFrame:
    """Distinct (vendor, catalog_id) with both parts, samples and distinct lots per product."""
    used = samples.where(F.col("vendor").isNotNull() & F.col("catalog_id").isNotNull())
    return used.groupBy("vendor", "catalog_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("lot_number").alias("n_lots"))


def citation_lookup_keys(products: DataFrame) -> DataFrame:
    """Search vendor, search code and vendor match mode per product.

    Active Motif codes starting 'AM' are searched without it; the combined
    'Millipore/Upstate' vendor searches as Millipore and matches any company
    containing 'Millipore'; Cell Signaling Technology codes lose trailing S's.
    """
    v, c = F.col("vendor"), F.col("catalog_id")
    am = (v == "Active Motif") & c.startswith("AM")
    combined = v == R.COMBINED_MILLIPORE
    return products.select(
        "vendor", "catalog_id",
        F.when(combined, F.lit("Millipore")).otherwise(v).alias("search_vendor"),
        F.when(am, drop_first(c, 2)).when(v == CST, rstrip_chars(c, "S")).otherwise(c)
        .alias("search_code"),
        F.when(combined, F.lit("contains")).otherwise(F.lit("equals")).alias("match_mode"))


def parsed_search_pages(pages: DataFrame, newest_only: bool = True) -> DataFrame:
    """(query_vendor, query_code, captured_at, no_matches, hits) per search capture."""
    src = captures.latest_search_pages(pages) if newest_only else pages
    return parse_search_pages(src.select("query_vendor", "query_code", "captured_at", "body"))


def extract_citation_hits(pages: DataFrame) -> DataFrame:
    """One row per hit of every capture; a page without hits gives one NULL row."""
    parsed = parsed_search_pages(pages, newest_only=False)
    out = parsed.select("query_vendor", "query_code", "captured_at", "no_matches",
                        F.explode_outer("hits").alias("h"))
    return out.select("query_vendor", "query_code", "captured_at", "no_matches",
                      F.col("h.pos").alias("pos"), F.col("h.hit_vendor").alias("hit_vendor"),
                      F.col("h.hit_code").alias("hit_code"), F.col("h.count_text").alias("count_text"))


def _hit_matches(h: Column, vendor: Column, code: Column, mode: Column) -> Column:
    vendor_ok = F.when(mode == "contains", h["hit_vendor"].contains(vendor)) \
        .otherwise(h["hit_vendor"] == vendor)
    return (h["hit_code"] == code) & F.coalesce(vendor_ok, F.lit(False))


def page_match_mode(query_vendor: Column) -> Column:
    """Match mode of a search judged by its own terms: containment for Millipore."""
    return F.when(query_vendor == "Millipore", F.lit("contains")).otherwise(F.lit("equals"))


def match_citation_hits(parsed: DataFrame) -> DataFrame:
    """Hits of each parsed page that match its own search terms, with parsed counts."""
    hits = parsed.select("query_vendor", "query_code", F.explode("hits").alias("h"))
    mode = page_match_mode(F.col("query_vendor"))
    matched = hits.where(_hit_matches(F.col("h"), F.col("query_vendor"), F.col("query_code"), mode))
    count = int_text(F.col("h.count_text")).try_cast("long")
    return matched.select("query_vendor", "query_code", F.col("h.pos").alias("pos"),
                          F.col("h.hit_vendor").alias("hit_vendor"), count.alias("count"),
                          count.isNull().alias("error"))


def resolve_counts(df: DataFrame, vendor: Column, code: Column, mode: Column) -> DataFrame:
    """Add n_citations and status from the joined page (no_matches, hits) columns.

    status: 'ok' (exactly one matching hit with an integer count),
    'no_matches' (NULL count), 'unmatched', 'ambiguous', 'bad_count', or
    'missing_capture' when no page was captured.
    """
    matched = F.filter(F.coalesce(F.col("hits"), F.array()), lambda h: _hit_matches(h, vendor, code, mode))
    staged = df.withColumn("_matched", matched)
    n = F.size("_matched")
    count = int_text(F.col("_matched")[0]["count_text"]).try_cast("long")
    status = (F.when(F.col("no_matches").isNull(), F.lit("missing_capture"))
              .when(F.col("no_matches"), F.lit("no_matches"))
              .when(n == 0, F.lit("unmatched"))
              .when(n > 1, F.lit("ambiguous"))
              .when(count.isNull(), F.lit("bad_count"))
              .otherwise(F.lit("ok")))
    staged = staged.withColumn("status", status)
    return staged.withColumn("n_citations", F.when(F.col("status") == "ok", count)).drop("_matched")


def resolve_citation_counts(parsed: DataFrame) -> DataFrame:
    """One count or NULL per searched key, judged by the page's own search terms."""
    qv, qc = F.col("query_vendor"), F.col("query_code")
    out = resolve_counts(parsed, qv, qc, page_match_mode(qv))
    return out.select("query_vendor", "query_code", "n_citations", "status")


def resolved_captures(history: DataFrame) -> DataFrame:
    """(query_vendor, query_code, captured_at, n_citations, status): every capture resolved on its own."""
    once = history.dropDuplicates(["query_vendor", "query_code", "captured_at"])
    qv, qc = F.col("query_vendor"), F.col("query_code")
    out = resolve_counts(parsed_search_pages(once, newest_only=False), qv, qc, page_match_mode(qv))
    return out.select("query_vendor", "query_code", "captured_at", "n_citations", "status")


def citation_count_changes(captures_: DataFrame):
    """(changes, unresolved captures) from the resolved captures of each search.

    A change is a pair of neighbouring resolved captures whose counts differ;
    NULL (no matches) differs from every number.
    """
    resolved = F.col("status").isin("ok", "no_matches")
    in_time = Window.partitionBy("query_vendor", "query_code").orderBy("captured_at")
    pairs = captures_.where(resolved).select(
        "query_vendor", "query_code", F.col("captured_at").alias("changed_at"),
        F.lag(F.struct("n_citations")).over(in_time).alias("_old"), F.col("n_citations").alias("new_citations"))
    changed = pairs.where(F.col("_old").isNotNull() & ~F.col("_old.n_citations").eqNullSafe(F.col("new_citations")))
    return (changed.select("query_vendor", "query_code", "changed_at",
                           F.col("_old.n_citations").alias("old_citations"), "new_citations"),
            captures_.where(~resolved).select("query_vendor", "query_code", "captured_at", "status"))


def product_citations(products: DataFrame, parsed: DataFrame, on_error: str = "quarantine"):
    """Citation count per product; products that do not resolve are rule errors.

    ``products`` holds distinct (vendor, catalog_id). A page with 'no
    matches' gives NULL, which is a valid answer distinct from 0.
    """
    keys = citation_lookup_keys(products.select("vendor", "catalog_id").dropDuplicates())
    pages = parsed.select(F.col("query_vendor").alias("search_vendor"),
                          F.col("query_code").alias("search_code"), "no_matches", "hits")
    joined = keys.join(pages, ["search_vendor", "search_code"], "left")
    # Companies trade under longer names that contain a searched one, so the search term decides how hits match.
    resolved = resolve_counts(joined, F.col("search_vendor"), F.col("search_code"),
                              page_match_mode(F.col("search_vendor")))
    flagged = resolved.withColumn(
        "errors", F.when(F.col("status").isin("ok", "no_matches"), F.array().cast("array<string>"))
        .otherwise(F.array(F.concat(F.lit("citations="), F.col("status")))))
    if on_error == "fail":
        return enforce_rules(flagged.select("vendor", "catalog_id", "n_citations", "errors"),
                             "fail", label="product")
    accepted, rejected = enforce_rules(
        flagged.select("vendor", "catalog_id", "n_citations", "status", "errors"), "quarantine")
    return (accepted.select("vendor", "catalog_id", "n_citations"),
            rejected.select("vendor", "catalog_id", "status"))


def citation_quantiles(resolved: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of citation counts per vendor (rank error about 1/accuracy)."""
    ok = resolved.where(F.col("status") == "ok")
    q = F.percentile_approx("n_citations", [0.25, 0.5, 0.75], accuracy)
    out = ok.groupBy(F.col("query_vendor").alias("vendor")).agg(
        F.count(F.lit(1)).alias("n_products"), q.alias("q"))
    return out.select("vendor", "n_products", F.col("q")[0].cast("long").alias("q25"),
                      F.col("q")[1].cast("long").alias("q50"), F.col("q")[2].cast("long").alias("q75"))
