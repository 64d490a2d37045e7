"""Page parsers and the jobs over them, against literal rows. All pages and prices here are made up for the tests."""

import datetime as dt

import pytest

from lotledger.operators import citations, summary, validations


def at(day):
    return dt.datetime(2015, 1, day)


VALIDATION_PAGE = """<html><body><div id="main"><h1><a href="/t/1">H3K4me3 &amp; co (multiple)</a></h1>
<table class="reagents"><tr><th>Source</th></tr>
<tr><td><a href="/s">Abcam</a> old</td><td> ab8580</td><td>&#52;2</td><td></td><td>Poly<br>clonal</td></tr></table>
<table class="validations"><tr><th>Type</th></tr>
<tr><td>Dot blot<td>Fly<td><b>Passed</b> twice<td>faint<br>band<td></td><td><a href="/i/1.png">view</a></td><td>Lab A</td></tr>
<tr><td>Western blot</td><td>Worm</td></tr></table></div></body></html>"""


def test_validation_page(spark):
    pages = spark.createDataFrame([(1, 7, 2, at(1), VALIDATION_PAGE), (2, 7, 3, at(1), "<html><body><div id='main'><h1>"),
                                   (3, 7, 4, at(1), "")],
                                  "capture_id long, crawl_id long, page_no long, captured_at timestamp, body string")
    headers = {tuple(r) for r in validations.extract_reagent_headers(pages).collect()}
    assert headers == {(1, 7, 2, "H3K4me3 & co", "Abcam", " ab8580", "42", None, "Poly"),
                       (2, 7, 3, *[None] * 6), (3, 7, 4, *[None] * 6)}
    assert {tuple(r) for r in validations.extract_validations(pages).collect()} == {
        (1, 1, "Dot blot", "Fly", "Passed", "faint", None, "/i/1.png", "Lab A"),
        (1, 2, "Western blot", "Worm", None, None, None, None, None)}


def search_page(*hits):
    rows = "".join(f'<div class="search-results-row"><div class="ab"><span class="ab-code">{code}</span></div>'
                   f'<div class="ab-company"> {company} <span>Verified</span></div>'
                   f'<div class="wide ab-cite"><div class="label radius">{count}</div></div></div>'
                   for code, company, count in hits)
    return f"<html><body>{rows or '<p>Your search returned no matches.</p>'}</body></html>"


SEARCHES = "query_vendor string, query_code string, captured_at timestamp, body string"


def test_citation_counts(spark):
    pages = spark.createDataFrame([
        ("Abcam", "ab1", at(1), search_page(("ab1", "Abcam", 9))),
        ("Abcam", "ab1", at(2), search_page(("ab1", "Diagenode", 1), ("ab1", "Abcam", 12))),
        ("Abcam", "ab2", at(1), search_page()),
        ("Abcam", "ab3", at(1), search_page(("ab3", "Abcam", 1), ("ab3", "Abcam", 1))),
        ("Abcam", "ab4", at(1), search_page(("ab44", "Abcam", 5))),
        ("Millipore", "07-1", at(1), search_page(("07-1", "EMD Millipore", 3)))], SEARCHES)
    parsed = citations.parsed_search_pages(pages)
    got = {(r.query_code, r.n_citations, r.status) for r in citations.resolve_citation_counts(parsed).collect()}
    assert got == {("ab1", 12, "ok"), ("ab2", None, "no_matches"), ("ab3", None, "ambiguous"),
                   ("ab4", None, "unmatched"), ("07-1", 3, "ok")}
    assert {tuple(r) for r in citations.match_citation_hits(parsed).where("query_code <> 'ab3'").collect()} == {
        ("Abcam", "ab1", 2, "Abcam", 12, False), ("Millipore", "07-1", 1, "EMD Millipore", 3, False)}


def test_citation_count_changes(spark):
    pages = [search_page(("ab1", "Abcam", n)) for n in (5, 5, 6)] + [
        search_page(), search_page(("ab1", "Other", 9)), search_page(), search_page(("ab1", "Abcam", 0))]
    rows = [("Abcam", "ab1", at(day), page) for day, page in enumerate(pages, 1)]
    rows += [rows[2], ("Abcam", "ab9", at(1), pages[0])]
    changes, unresolved = citations.citation_count_changes(
        citations.resolved_captures(spark.createDataFrame(rows, SEARCHES)))
    assert sorted(tuple(r)[1:] for r in changes.collect()) == [
        ("ab1", at(3), 5, 6), ("ab1", at(4), 6, None), ("ab1", at(7), None, 0)]
    assert sorted(tuple(r)[1:] for r in unresolved.collect()) == [
        ("ab1", at(5), "unmatched"), ("ab9", at(1), "unmatched")]


def abcam(code):
    return f'<form><input name="q" value=""><input name="ProductCode" value="{code}"></form>'


def payload(*sizes, country="gb"):
    sizes = ",".join(f'{{"Size": "{amount} &micro;g", "Price": "&pound;{price}"}}' for amount, price in sizes)
    return f'{{"size-information": {{"CountryCode": "{country}", "Sizes": [{sizes}]}}}}'


def purchase(*rows):
    rows = "".join(f'<tr><td class="size-tests">{size}</td><td class="price">{price}</td></tr>' for size, price in rows)
    return ('<table id="purchase"><thead><tr><th id="th-price">Price (&pound;)</th></tr></thead><tbody>' + rows
            + '<tr><td>Custom size</td><td class="price">ask</td></tr></tbody></table>')


def applications(size, price):
    return (f'<div id="title"><table class="app-table"><tr><td>1</td><td>&nbsp;{size}</td>'
            f'<td><strong>&pound;{price}</strong></td></tr></table></div>')


@pytest.fixture(scope="module")
def price_tables(spark):
    ids = [("AB1",), ("ab2",), ("ab3",), ("ab4",), ("5s",), ("6S",), ("am7",), ("am8",), ("x",), ("ab9",), ("AB9",)]
    pages = [("ab1", at(1), abcam("ab0")), ("ab1", at(2), abcam("ab1")), ("ab2", at(1), abcam("ab2")),
             ("ab3", at(1), abcam("ab3")), ("ab4", at(1), abcam("ab4")),
             ("5s", at(1), purchase(("20 &micro;l (2 blots)", "94.15"))), ("6s", at(3), purchase()),
             ("am7", at(1), applications("100 &micro;g", "285.94")), ("ab9", at(1), abcam("ab9"))]
    payloads = [("ab1", at(1), payload((50, "140.55"), (100, 200))), ("ab2", at(1), payload()),
                ("ab3", at(1), payload((1, 1), country="us")), ("ab9", at(1), payload((1, 1)))]
    capture = "product_id string, captured_at timestamp, body string"
    return (spark.createDataFrame(ids, "product_id string"), spark.createDataFrame(pages, capture),
            spark.createDataFrame(payloads, capture))


def test_small_distinct_counts_are_exact(spark):
    rows = [(f"v{v}", f"c{i % 70}", f"l{i}") for v in range(60) for i in range(40 + v)]
    samples = spark.createDataFrame(rows + rows[:500], "vendor string, catalog_id string, lot_number string")
    got = {r.vendor: (r.n_lots, r.n_products) for r in summary.approx_distinct_lots_by_vendor(samples).collect()}
    assert got == {f"v{v}": (40 + v, min(40 + v, 70)) for v in range(60)}
