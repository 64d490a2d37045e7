"""Planning tables over small rows made up for the tests."""

import pytest
from pyspark.errors import AnalysisException

from lotledger.operators import planning as P
from lotledger.sources.tables import read_sample_listing_csv


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_uncaptured_searches(spark):
    products = spark.createDataFrame([("Active Motif", "AM300"), ("Abcam", "ab1"), ("Abcam", "ab2"),
                                      ("Cell Signaling Technology", "9733S")], "vendor string, catalog_id string")
    searches = spark.createDataFrame([("Abcam", "ab1"), ("Abcam", "ab1"), ("abcam", "ab2")],
                                     "query_vendor string, query_code string")
    assert rows(P.uncaptured_searches(products, searches)) == [
        ("300 Active Motif",), ("9733 Cell Signaling Technology",), ("ab2 Abcam",)]


def test_uncaptured_price_pages(spark):
    def table(*ids):
        return spark.createDataFrame([(i,) for i in ids], "product_id string")
    got = P.uncaptured_price_pages(table("AB1", "ab1", "ab2", "ab3", "20s", "am7", "odd"), table("ab1", "ab2", "20s"),
                                   table("ab1", "ab3"))
    assert rows(P.worklist(price_page=got)) == [("price_page", "ab2"), ("price_page", "ab3"), ("price_page", "am7")]


@pytest.fixture
def unit_prices(spark):
    offers = [("Active Motif", "AM300", 100.0, "ug", 200.0), ("Active Motif", "300", 10.0, "ug", 10.0),
              ("Active Motif", "300", 0.0, "ug", 5.0), ("Abcam", "ab1", 50.0, "ul", 100.0)]
    return P.lowest_unit_prices(spark.createDataFrame(
        offers, "vendor string, product_id string, amount double, unit string, price double"))


SAMPLE = ("experiment string, target string, vendor string, catalog_id string, reagent_value double, "
          "reagent_unit string")


def test_experiment_costs(spark, unit_prices):
    samples = spark.createDataFrame([
        ("A", "t", "Active Motif", "300", 5.0, "ug"), ("A", "t", "Active Motif", "300", 2.0, "ug"),
        ("A", "t", "Active Motif", "300", None, "ug"), ("A", "t", "Abcam", "ab1", 3.0, "ul"),
        ("B", "t", "Abcam", "ab1", 3.0, "ug"), (None, None, None, None, None, None)], SAMPLE)
    assert rows(P.experiment_costs(samples, unit_prices)) == [
        ("A", 4, 3, 13.0, 6.0), ("B", 1, 0, None, None), (None, 1, 0, None, None)]


def test_buying_guide(spark, unit_prices):
    samples = spark.createDataFrame([("A", "H3K4me3", "Abcam", "ab1", None, None)] * 2
                                    + [("A", None, "Abcam", "ab1", None, None)], SAMPLE)
    tests = P.counted_tests(spark.createDataFrame([
        ("H3K4Me3", "Active Motif", "300", "1", "WB", "Passed"), ("H3K4me3", "Active Motif", "300", "2", "WB", "Failed"),
        ("H3K9me3", "Active Motif", "300", "1", "WB", "Passed"), ("H3K9me3", "Abcam", "ab9", None, "WB", "Passed"),
    ], "target string, vendor string, catalog_id string, lot_number string, method string, result string"))
    citations = spark.createDataFrame([("Abcam", "ab1", 7)], "vendor string, catalog_id string, n_citations long")
    guide = P.buying_guide(P.products_by_target(samples, tests), tests, citations, unit_prices)
    assert rows(guide) == [
        ("H3K4me3", "Abcam", "ab1", 2, None, None, 7, None, 2.0),
        ("H3K4me3", "Active Motif", "300", 0, 2, 1, None, 1.0, None),
        ("H3K9me3", "Active Motif", "300", 0, 2, 1, None, 1.0, None)]


def test_vendor_suggestions(spark):
    spellings = spark.createDataFrame([
        ("Diagenod", 1, 0), ("Diagenod", 0, 1), (" WAKO ", 1, 0), ("Abcam", 1, 0), ("none", 1, 0), (None, 1, 0)],
        "raw_vendor string, n_samples long, n_pages long")
    assert rows(P.suggest_vendors(spellings)) == [(" WAKO ", "Wako", 0, 1, 0), ("Diagenod", "Diagenode", 1, 1, 1)]


def test_listing_from_csv(spark, tmp_path):
    # Made-up export: columns in another order, one extra, quotes and line breaks in fields.
    (tmp_path / "listing.csv").write_text(
        'Center,# GEO Accession ,Experiment,Extra,Sample Name,NA Accession\n'
        'UW,GSM1,"H3K4me3, ""pure""",x," two\nlines ",\n'
        'null,GSM1,"",x,back\\slash,007\n', encoding="utf-8")
    assert rows(read_sample_listing_csv(spark, str(tmp_path / "listing.csv"))) == [
        ("GSM1", " two\nlines ", 'H3K4me3, "pure"', None, "UW"), ("GSM1", "back\\slash", None, "007", "null")]
    (tmp_path / "short.csv").write_text("GEO Accession,Center\nGSM1,UW\n", encoding="utf-8")
    with pytest.raises(AnalysisException):
        read_sample_listing_csv(spark, str(tmp_path / "short.csv"))
