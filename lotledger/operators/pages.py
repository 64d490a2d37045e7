"""Captured HTML pages to raw cell values, one Arrow batch at a time.

These are the only Python steps of the jobs. Each parser reads the body
column of a batch, walks the page with the small markup reader and returns
raw strings (first text nodes, hrefs, direct text); every cleaning or
matching rule on those strings is a Column expression downstream. Pass only
the key columns and the body in (Catalyst cannot prune through Python).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lotledger.functions import markup
from lotledger.rules import NO_MATCHES_TEXT

S, L, B = T.StringType(), T.LongType(), T.BooleanType()

TEST_FIELDS = ["method", "species", "result", "notes", "conditions", "evidence_image", "lab"]
TEST_TYPE = T.StructType([T.StructField("pos", L)] + [T.StructField(f, S) for f in TEST_FIELDS])
HEADER_FIELDS = ["target", "vendor", "catalog_id", "lot_number", "host", "clonality"]
VALIDATION_PAGE_FIELDS = ([T.StructField(f, S) for f in HEADER_FIELDS]
                          + [T.StructField("tests", T.ArrayType(TEST_TYPE))])

HIT_TYPE = T.StructType([T.StructField("pos", L), T.StructField("hit_vendor", S),
                         T.StructField("hit_code", S), T.StructField("count_text", S)])
SEARCH_PAGE_FIELDS = [T.StructField("no_matches", B), T.StructField("hits", T.ArrayType(HIT_TYPE))]

ROW_TYPE = T.StructType([T.StructField("pos", L), T.StructField("size_text", S),
                         T.StructField("price_text", S), T.StructField("n_cells", L)])
PRODUCT_PAGE_FIELDS = [T.StructField("product_code", S), T.StructField("price_header", S),
                       T.StructField("purchase_rows", T.ArrayType(ROW_TYPE)),
                       T.StructField("app_rows", T.ArrayType(ROW_TYPE))]

INDEX_FIELDS = [T.StructField("total_text", S)]


def _map_pages(df: DataFrame, keys: list[str], fields: list[T.StructField], parse_one) -> DataFrame:
    from lotledger.session import ship_package
    ship_package(df.sparkSession)
    schema = T.StructType([df.schema[k] for k in keys] + fields)
    arrow_schema = _arrow_schema(schema)
    names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            bodies = batch.column("body").to_pylist()
            parsed = [parse_one(b) for b in bodies]
            columns = [batch.column(k) for k in keys]
            for i, name in enumerate(names):
                columns.append(pa.array([p[i] for p in parsed], type=arrow_schema.field(name).type))
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.select(*keys, "body").mapInArrow(run, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    def conv(dt):
        if isinstance(dt, T.StringType):
            return pa.string()
        if isinstance(dt, T.LongType):
            return pa.int64()
        if isinstance(dt, T.BooleanType):
            return pa.bool_()
        if isinstance(dt, T.TimestampType):
            return pa.timestamp("us", tz="UTC")
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        if isinstance(dt, T.StructType):
            return pa.struct([pa.field(f.name, conv(f.dataType)) for f in dt.fields])
        raise TypeError(dt)
    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


# ------------------------------------------------------------ validation pages

def parse_validation_page(body, header_classes=("reagents",)):
    """(target, vendor, catalog, lot, host, clonality, tests) of one page."""
    root = markup.parse(body)
    target = None
    main = root.find("div", id="main")
    if main is not None:
        for h1 in main.child_elements("h1"):
            links = h1.child_elements("a")
            if links:
                target = links[0].first_text()
                break
    if target is not None and target.endswith(" (multiple)"):
        target = target[: -len(" (multiple)")]
    header = [None] * 5
    table = None
    for cls in header_classes:
        table = root.find("table", cls=cls)
        if table is not None:
            break
    if table is not None:
        rows = markup.table_rows(table)
        if len(rows) >= 2:
            row_cells = markup.cells(rows[1])
            header = [markup.cell_first_text(row_cells, i) for i in range(1, 6)]
    tests = []
    vtable = root.find("table", cls="validations")
    if vtable is not None:
        for pos, row in enumerate(markup.table_rows(vtable)[1:], start=1):
            row_cells = markup.cells(row)
            image = None
            if len(row_cells) >= 6:
                link = row_cells[5].find("a")
                if link is not None:
                    image = link.attrs.get("href")
            values = [markup.cell_first_text(row_cells, i) for i in (1, 2, 3, 4, 5)]
            tests.append({"pos": pos, "method": values[0], "species": values[1],
                          "result": values[2], "notes": values[3], "conditions": values[4],
                          "evidence_image": image, "lab": markup.cell_first_text(row_cells, 7)})
    return [target, *header, tests]


def parse_validation_pages(pages: DataFrame, keys=("capture_id", "crawl_id", "page_no")) -> DataFrame:
    return _map_pages(pages, list(keys), VALIDATION_PAGE_FIELDS, parse_validation_page)


# ------------------------------------------------------------ validation index

def parse_index_page(body):
    """Text of the second <b> in div.pagination_info (the advertised total)."""
    root = markup.parse(body)
    block = root.find("div", cls="pagination_info")
    if block is None:
        return [None]
    bolds = list(block.find_all("b"))
    if len(bolds) < 2:
        return [None]
    return ["".join(bolds[1].texts())]


def parse_index_pages(index: DataFrame) -> DataFrame:
    return _map_pages(index, ["crawl_id"], INDEX_FIELDS, parse_index_page)


# ------------------------------------------------------- citation search pages

def parse_search_page(body):
    """No-matches flag and hits: code (first text of span.ab-code), company direct text, count."""
    no_matches = body is not None and NO_MATCHES_TEXT in body
    root = markup.parse(body)
    hits = []
    for pos, row in enumerate(root.find_all("div", cls="search-results-row"), start=1):
        code = None
        for ab in row.child_elements("div"):
            if ab.has_class("ab"):
                for span in ab.child_elements("span"):
                    if span.has_class("ab-code"):
                        texts = span.direct_texts()
                        code = texts[0] if texts else None
                        break
                break
        vendor = None
        for company in row.child_elements("div"):
            if company.has_class("ab-company"):
                vendor = " ".join(company.direct_texts()).strip()
                break
        count = None
        for cite in row.child_elements("div"):
            if cite.has_class("ab-cite"):
                for label in cite.child_elements("div"):
                    if label.has_class("label"):
                        texts = label.direct_texts()
                        count = texts[0] if texts else None
                        break
                break
        hits.append({"pos": pos, "hit_vendor": vendor, "hit_code": code, "count_text": count})
    return [no_matches, hits]


def parse_search_pages(pages: DataFrame, keys=("query_vendor", "query_code", "captured_at")) -> DataFrame:
    return _map_pages(pages, list(keys), SEARCH_PAGE_FIELDS, parse_search_page)


# ----------------------------------------------------------- product pages

def parse_product_page(body):
    """Raw fields of the three vendor layouts; absent layouts give NULL/empty."""
    root = markup.parse(body)
    code = None
    for node in root.find_all("input"):
        if node.attrs.get("name") == "ProductCode":
            code = node.attrs.get("value")
            break
    header = None
    purchase_rows = []
    purchase = root.find("table", id="purchase")
    if purchase is not None:
        th = purchase.find("th", id="th-price")
        if th is not None:
            header = th.text()
        pos = 0
        for section in purchase.child_elements("tbody"):
            for row in section.child_elements("tr"):
                pos += 1
                size = price = None
                for cell in row.child_elements("td"):
                    if cell.has_class("size-tests") and size is None:
                        texts = cell.direct_texts()
                        size = texts[0] if texts else None
                    if cell.has_class("price") and price is None:
                        texts = cell.direct_texts()
                        price = texts[0] if texts else None
                purchase_rows.append({"pos": pos, "size_text": size, "price_text": price,
                                      "n_cells": len(row.child_elements("td"))})
    app_rows = []
    title = root.find("div", id="title")
    if title is not None:
        pos = 0
        for table in title.find_all("table", cls="app-table"):
            for row in table.find_all("tr"):
                pos += 1
                row_cells = row.child_elements("td")
                size = row_cells[1].direct_texts() if len(row_cells) >= 2 else []
                price_cell = row_cells[2] if len(row_cells) >= 3 else None
                price = None
                if price_cell is not None:
                    strong = price_cell.find("strong")
                    price = strong.first_text() if strong is not None else price_cell.first_text()
                app_rows.append({"pos": pos, "size_text": size[0] if size else None,
                                 "price_text": price, "n_cells": len(row_cells)})
    return [code, header, purchase_rows, app_rows]


def parse_product_pages(pages: DataFrame, keys=("product_id",)) -> DataFrame:
    return _map_pages(pages, list(keys), PRODUCT_PAGE_FIELDS, parse_product_page)
