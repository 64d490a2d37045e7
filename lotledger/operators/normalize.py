"""Normalisers: vendor, catalogue id, lot, target, sex, protocol and amounts.

Each rule is applied as a short chain of projections over a table: every
intermediate value is its own column, so no expression repeats its input
(nested CASE chains that repeat their input grow past the code-generation
limit and fall back to slow interpretation). All steps are row-local; a
whole table is cleaned with no shuffle. Blanks and sentinels give NULL,
never ''. Every rule also yields a non-NULL error flag.

The vendor is normalised first: catalogue-id and lot rules branch on the
canonical vendor, which is what makes sample and validation keys meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger import rules as R
from lotledger.functions.text import (chop_end, compiled_apart, digits_text, int_text, is_int_text,
                                      is_number_text, lstrip_chars, nullif_empty, number_value,
                                      rstrip_chars, signed_digits_text, strip, strip_chars)

CST = "Cell Signaling Technology"


def _lit_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def drop_first(c: Column, n: int) -> Column:
    """Python's s[n:]."""
    return F.substring(c, F.lit(n + 1), F.greatest(F.length(c) - n, F.lit(0)))


def _steps(df: DataFrame, layers: list[list[tuple[str, Column]]]) -> DataFrame:
    """Add columns layer by layer: one projection per layer, not one per column.

    Columns of a layer may only use columns of earlier layers.
    """
    for layer in layers:
        df = df.withColumns(dict(layer))
    return df


def _names(layers) -> list[str]:
    return [name for layer in layers for name, _ in layer]


def _override(value: Column, vendor_name: str) -> Column:
    for (vn, src), dst in R.CATALOG_OVERRIDES.items():
        if vn == vendor_name:
            value = F.when(value == src, F.lit(dst)).otherwise(value)
    return value


# ---------------------------------------------------------------- vendors

def apply_vendor_rule(df: DataFrame, raw: str, out: str = "vendor", error: str = "vendor_error",
                      known=R.KNOWN_VENDORS, aliases=R.VENDOR_ALIASES,
                      case_free=R.CASE_FREE_VENDORS, blanks=R.VENDOR_BLANKS) -> DataFrame:
    """Canonical vendor and error flag for a raw vendor spelling. No trimming."""
    r = F.col(raw)
    t = f"_{out}_mapped"
    blank = r.isNull() | r.isin(*blanks)
    mapped = F.coalesce(
        F.try_element_at(_lit_map(aliases), r),
        *[F.when(F.lower(r) == name.lower(), F.lit(name)) for name in case_free],
        F.when(r.isin(*known), r))
    df = df.withColumn(t, F.when(~blank, mapped))
    return df.withColumns({out: F.col(t), error: ~blank & F.col(t).isNull()}).drop(t)


# ----------------------------------------------------------- catalogue ids

def apply_catalog_rule(df: DataFrame, raw: str, vendor: str, out: str = "catalog_id",
                       error: str = "catalog_id_error", blanks=R.CATALOG_BLANKS) -> DataFrame:
    """Canonical catalogue id under the canonical vendor's rule set.

    A non-blank id needs a known vendor. Number steps take digits only and
    drop leading zeros.
    """
    p = f"_{out}_"
    c, v = F.col(raw), F.col(vendor)
    n = len(R.DISCONTINUED_SUFFIX)
    c2 = F.col(p + "c2")
    pattern = "^(pab|cs|sn)-?([0-9]{3})-?([0-9]{3})$"
    mp = F.when(F.lit(False), c2)
    for prefix in R.MILLIPORE_PREFIXES:
        mp = mp.when(c2.startswith(prefix), strip(drop_first(c2, len(prefix))))
    steps = [[
        (p + "blank", c.isNull() | c.isin(*blanks)),
        (p + "c2", F.when(c.endswith(R.DISCONTINUED_SUFFIX), strip(chop_end(c, n))).otherwise(c)),
    ], [
        # Abcam: lower-case; cut at the first '-'; without an 'ab' prefix, 'ab' + number.
        (p + "ab1", F.substring_index(F.lower(_override(c2, "Abcam")), "-", 1)),
        (p + "cst1", F.upper(_override(c2, CST))),
        # Active Motif: listed ids kept; else drop a leading 'am', remove '-', int.
        (p + "am1", F.replace(F.when(F.lower(c2).startswith("am"), drop_first(c2, 2)).otherwise(c2),
                              F.lit("-"), F.lit(""))),
        # Diagenode: drop the trailing pack code, fix one typo, then family and
        # two groups of three digits, dashes optional.
        (p + "dg1", F.lower(_override(
            F.when(c2.endswith(R.DIAGENODE_TRAILER), chop_end(c2, len(R.DIAGENODE_TRAILER)))
            .otherwise(c2), "Diagenode"))),
    ], [
        (p + "ab2", F.when(F.col(p + "ab1").startswith("ab"), F.col(p + "ab1"))
         .otherwise(F.concat(F.lit("ab"), digits_text(F.col(p + "ab1"))))),
        # Cell Signaling Technology: upper-case; unless it ends in S, drop
        # trailing Bs and take int + 'S'.
        (p + "cst1b", rstrip_chars(F.col(p + "cst1"), "B")),
    ]]
    dg1 = F.col(p + "dg1")
    steps += [[
        (p + "canon",
         F.when(v == "Abcam", F.col(p + "ab2"))
         .when(v == CST, F.when(F.col(p + "cst1").endswith("S"), F.col(p + "cst1"))
               .otherwise(F.concat(digits_text(F.col(p + "cst1b")), F.lit("S"))))
         .when(v == "Active Motif", F.when(c2.isin(*R.CATALOG_KEEP["Active Motif"]), c2)
               .otherwise(digits_text(F.col(p + "am1"))))
         .when(v == "Millipore", mp.otherwise(c2))
         .when(v == "Diagenode", F.when(dg1.rlike(pattern), F.concat_ws(
             "-", F.try_element_at(_lit_map(R.DIAGENODE_FAMILIES), F.regexp_extract(dg1, pattern, 1)),
             F.regexp_extract(dg1, pattern, 2), F.regexp_extract(dg1, pattern, 3))))
         .otherwise(c2)),
    ], [
        (p + "err", ~F.col(p + "blank") & (v.isNull() | F.col(p + "canon").isNull())),
    ]]
    df = _steps(df, steps)
    ok = ~F.col(p + "blank") & ~F.col(p + "err")
    df = df.withColumns({out: F.when(ok, nullif_empty(F.col(p + "canon"))), error: F.col(p + "err")})
    return df.drop(*_names(steps))


# ------------------------------------------------------------------- lots

def apply_lot_rule(df: DataFrame, raw: str, vendor: str, out: str = "lot_number",
                   error: str = "lot_number_error", blanks=R.LOT_BLANKS) -> DataFrame:
    """Canonical lot number under the canonical vendor's rule set.

    Where a lot must be a number, a sign and spaces around it are allowed.
    """
    p = f"_{out}_"
    c, v = F.col(raw), F.col(vendor)
    l2 = F.col(p + "l2")
    steps = [[
        (p + "blank", c.isNull() | c.isin(*blanks)),
        # A leading 'lot' in any case goes, with the '#'s right after it; no trimming.
        (p + "l2", F.when(F.lower(c).startswith("lot"), lstrip_chars(drop_first(c, 3), "#")).otherwise(c)),
    ], [
        (p + "u", lstrip_chars(l2, "u")),
    ], [
        (p + "canon",
         F.when(v == "Abcam", F.when(l2.startswith(R.ABCAM_LOT_PREFIX) | l2.isin(*R.ABCAM_LOT_KEEP), l2)
                .otherwise(signed_digits_text(F.col(p + "u"))))
         .when(v == "Active Motif", signed_digits_text(l2))
         .when(v == "Diagenode", F.replace(l2, F.lit("-"), F.lit("")))
         .when(v == "Millipore", F.when(l2.startswith("dam"), F.upper(l2)).otherwise(l2))
         .otherwise(l2)),
    ], [
        (p + "err", ~F.col(p + "blank") & (v.isNull() | F.col(p + "canon").isNull())),
    ]]
    df = _steps(df, steps)
    ok = ~F.col(p + "blank") & ~F.col(p + "err")
    df = df.withColumns({out: F.when(ok, nullif_empty(F.col(p + "canon"))), error: F.col(p + "err")})
    return df.drop(*_names(steps))


# ---------------------------------------------------------------- targets

def target_rule(raw) -> Column:
    """Canonical histone-mark spelling: 'Me' -> 'me', 'Ac' -> 'ac', no 'Histone'."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    t = F.replace(F.replace(raw, F.lit("Me"), F.lit("me")), F.lit("Ac"), F.lit("ac"))
    return t


def apply_target_rule(df: DataFrame, raw: str, out: str = "target") -> DataFrame:
    t = f"_{out}_t"
    df = df.withColumn(t, target_rule(raw))
    tc = F.col(t)
    df = df.withColumn(out, nullif_empty(
        F.when(tc.startswith("Histone"), strip(drop_first(tc, len("Histone")))).otherwise(tc)))
    return df.drop(t)


# -------------------------------------------------------------------- sex

def sex_rule(*values) -> Column:
    """'Male' if any value equals 'male' in any case, else 'Female' likewise."""
    lowered = F.array(*[F.lower(F.col(v) if isinstance(v, str) else v) for v in values])
    return (F.when(F.array_contains(lowered, "male"), F.lit("Male"))
            .when(F.array_contains(lowered, "female"), F.lit("Female")))


# --------------------------------------------------------------- protocol

def apply_protocol_rule(df: DataFrame, raw: str, out: str = "protocol",
                        error: str = "protocol_error", labels=R.PROTOCOL_LABELS,
                        blanks=R.PROTOCOL_BLANKS) -> DataFrame:
    r = F.col(raw)
    blank = r.isNull() | r.isin(*blanks)
    t = f"_{out}_m"
    df = df.withColumn(t, F.when(~blank, F.try_element_at(_lit_map(labels), r)))
    return df.withColumns({out: F.col(t), error: ~blank & F.col(t).isNull()}).drop(t)


# ----------------------------------------------------------------- amounts

def _finish_amount(df, p, prefix, error):
    ok = ~F.col(p + "blank") & ~F.col(p + "err")
    amount = F.when(ok, nullif_empty(F.col(p + "rest")))
    df = df.withColumn(f"{prefix}amount", amount)
    df = df.withColumns({f"{prefix}value": F.when(ok, number_value(F.col(f"{prefix}amount"))),
                         f"{prefix}unit": F.when(ok, F.col(p + "unit")),
                         error: F.col(p + "err")})
    return df.drop(p + "blank", p + "s", p + "rest", p + "unit", p + "err", p + "mg", p + "ug",
                   p + "ul", p + "ng", p + "mc", p + "comma", p + "ok")


def apply_reagent_amount_rule(df: DataFrame, raw: str, prefix: str = "reagent_",
                              error: str = "reagent_amount_error") -> DataFrame:
    """Antibody dose -> {prefix}amount text, {prefix}value, {prefix}unit ('ug'/'ul')."""
    p = f"_{prefix}a_"
    r, s = F.col(raw), F.col(p + "s")
    mg, ug, ul = F.col(p + "mg"), F.col(p + "ug"), F.col(p + "ul")
    df = _steps(df, [[
        (p + "blank", r.isNull() | r.isin(*R.REAGENT_AMOUNT_BLANKS)),
        (p + "s", F.replace(strip_chars(r, "~"), F.lit(" "), F.lit("")))], [
        (p + "mg", s.contains("micrograms")), (p + "ug", s.contains("ug")), (p + "ul", s.contains("ul"))], [
        (p + "rest", F.when(mg, chop_end(s, len("micrograms"))).when(ug | ul, chop_end(s, 2))),
        (p + "unit", F.when(mg | ug, F.lit("ug")).when(ul, F.lit("ul")))], [
        (p + "err", ~F.col(p + "blank") & (F.col(p + "unit").isNull()
                                          | (mg & ~is_number_text(F.col(p + "rest")))))],
    ])
    return _finish_amount(df, p, prefix, error)


def apply_bead_amount_rule(df: DataFrame, raw: str, prefix: str = "beads_",
                           error: str = "beads_amount_error") -> DataFrame:
    """Bead dose -> amount, value and unit ('count' for comma numbers, else 'ul')."""
    p = f"_{prefix}a_"
    r, s = F.col(raw), F.col(p + "s")
    cleaned = F.lower(r)
    for noise in R.BEAD_NOISE:
        cleaned = F.replace(cleaned, F.lit(noise), F.lit(""))
    comma, ul = F.col(p + "comma"), F.col(p + "ul")
    no_commas = F.replace(s, F.lit(","), F.lit(""))
    df = _steps(df, [[
        (p + "blank", r.isNull() | r.isin(*R.BEAD_AMOUNT_BLANKS)),
        (p + "s", F.replace(cleaned, F.lit(" "), F.lit("")))], [
        (p + "comma", s.contains(",")), (p + "ul", s.contains("ul"))], [
        (p + "rest", F.when(comma, int_text(no_commas)).when(ul, chop_end(s, 2))),
        (p + "unit", F.when(comma, F.lit("count")).when(ul, F.lit("ul")))], [
        (p + "ok", F.when(comma, F.col(p + "rest").isNotNull())
         .when(ul, is_number_text(F.col(p + "rest"))).otherwise(F.lit(False)))], [
        (p + "err", ~F.col(p + "blank") & ~F.col(p + "ok"))],
    ])
    return _finish_amount(df, p, prefix, error)


def apply_chromatin_amount_rule(df: DataFrame, raw: str, prefix: str = "chromatin_",
                                error: str = "chromatin_amount_error") -> DataFrame:
    """Chromatin input -> amount or range, value, unit ('ug', 'ng', 'million cells')."""
    p = f"_{prefix}a_"
    r, s = F.col(raw), F.col(p + "s")
    mg, mc, ug, ng = F.col(p + "mg"), F.col(p + "mc"), F.col(p + "ug"), F.col(p + "ng")
    df = _steps(df, [[
        (p + "blank", r.isNull() | r.isin(*R.CHROMATIN_AMOUNT_BLANKS)),
        (p + "s", F.replace(F.replace(F.lower(r), F.lit(" "), F.lit("")), F.lit("to"), F.lit("-")))], [
        (p + "mg", s.contains("micrograms")), (p + "mc", s.contains("millioncells")),
        (p + "ug", s.contains("ug")), (p + "ng", s.contains("ng"))], [
        (p + "rest", F.when(mg, strip(chop_end(s, len("micrograms"))))
         .when(mc, strip(chop_end(s, len("millioncells")))).when(ug | ng, chop_end(s, 2))),
        (p + "unit", F.when(mg, F.lit("ug")).when(mc, F.lit("million cells"))
         .when(ug, F.lit("ug")).when(ng, F.lit("ng")))], [
        (p + "err", ~F.col(p + "blank") & (F.col(p + "unit").isNull()
                                          | (mg & ~is_number_text(F.col(p + "rest")))))],
    ])
    return _finish_amount(df, p, prefix, error)


def apply_lot_key_rules(df: DataFrame, vendor: str, catalog_id: str, lot_number: str) -> DataFrame:
    """Canonical vendor, catalog_id and lot_number plus per-part error flags.

    Adds vendor, catalog_id, lot_number, vendor_error, catalog_id_error and
    lot_number_error; the raw columns must have other names.
    """
    df = compiled_apart(apply_vendor_rule(df, vendor, "vendor", "vendor_error"))
    df = compiled_apart(apply_catalog_rule(df, catalog_id, "vendor", "catalog_id", "catalog_id_error"))
    return apply_lot_rule(df, lot_number, "vendor", "lot_number", "lot_number_error")


# ------------------------------------------------------ per-value tables

def normalize_vendors(df: DataFrame, vendor: str = "raw_vendor") -> DataFrame:
    return apply_vendor_rule(df, vendor, "vendor", "error")


def normalize_catalog_ids(df: DataFrame, vendor: str = "raw_vendor",
                          catalog_id: str = "raw_catalog_id") -> DataFrame:
    """Canonical catalogue id; the raw vendor is normalised first."""
    df = apply_vendor_rule(df, vendor, "_vendor", "_vendor_error")
    df = apply_catalog_rule(df, catalog_id, "_vendor", "catalog_id", "error")
    return df.drop("_vendor", "_vendor_error")


def normalize_lot_numbers(df: DataFrame, vendor: str = "raw_vendor",
                          lot_number: str = "raw_lot") -> DataFrame:
    df = apply_vendor_rule(df, vendor, "_vendor", "_vendor_error")
    df = apply_lot_rule(df, lot_number, "_vendor", "lot_number", "error")
    return df.drop("_vendor", "_vendor_error")


def normalize_targets(df: DataFrame, target: str = "raw_target") -> DataFrame:
    return apply_target_rule(df, target, "target")


def normalize_protocols(df: DataFrame, protocol: str = "raw_protocol") -> DataFrame:
    return apply_protocol_rule(df, protocol, "protocol", "error")


def _plain_amounts(df, fn, raw):
    out = fn(df, raw, prefix="", error="error")
    return out


def normalize_reagent_amounts(df: DataFrame, amount: str = "raw_amount") -> DataFrame:
    return _plain_amounts(df, apply_reagent_amount_rule, amount)


def normalize_bead_amounts(df: DataFrame, amount: str = "raw_amount") -> DataFrame:
    return _plain_amounts(df, apply_bead_amount_rule, amount)


def normalize_chromatin_amounts(df: DataFrame, amount: str = "raw_amount") -> DataFrame:
    return _plain_amounts(df, apply_chromatin_amount_rule, amount)


# ---------------------------------------------------- carrying amounts forward

def carry_forward_amounts(df: DataFrame, order_col: str = "order_key",
                          groups=(("beads_amount", "beads_value", "beads_unit"),
                                  ("chromatin_amount", "chromatin_value", "chromatin_unit")),
                          bucket_width: int = 100_000) -> DataFrame:
    """Fill gaps from the nearest earlier row that has a value, per column group.

    The order is a numeric column. Rows are cut into buckets of the order key
    so that no window holds the whole table: within a bucket a running
    last-non-NULL fills gaps, and the last value of all earlier buckets (one
    small row per bucket) is carried in for gaps at a bucket's start. A group
    is filled only where its first column is NULL.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets_in_order = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tails = []
    for i, cols in enumerate(groups):
        packed = F.when(F.col(cols[0]).isNotNull(),
                        F.struct(F.col(order_col).alias("k"), *[F.col(c) for c in cols]))
        keyed = keyed.withColumn(f"_pack{i}", packed)
        tails.append(F.max(f"_pack{i}").alias(f"_tail{i}"))
    # One row per bucket: its last present value per group (max by order key);
    # the carry-in of a bucket is the last of those over all earlier buckets.
    per_bucket = keyed.groupBy("_bucket").agg(*tails)
    carry = per_bucket.select(
        "_bucket", *[F.last(F.col(f"_tail{i}"), ignorenulls=True).over(buckets_in_order).alias(f"_in{i}")
                     for i in range(len(groups))])
    runs = keyed.select("*", *[F.last(f"_pack{i}", ignorenulls=True).over(within).alias(f"_run{i}")
                               for i in range(len(groups))])
    joined = runs.join(carry, "_bucket", "left")
    fills = {}
    for i, cols in enumerate(groups):
        joined = joined.withColumn(f"_src{i}", F.coalesce(F.col(f"_run{i}"), F.col(f"_in{i}")))
        for c in cols:
            fills[c] = F.when(F.col(cols[0]).isNull(), F.col(f"_src{i}")[c]).otherwise(F.col(c))
    out = joined.withColumns(fills)
    temps = [f"_{k}{i}" for k in ("pack", "run", "in", "src") for i in range(len(groups))]
    return out.drop("_bucket", *temps)
