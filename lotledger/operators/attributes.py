"""Sample records (SOFT text) to characteristic attributes.

A record line looks like '!Sample_characteristics_ch1 = key: value'. Lines
are stripped, cut at the first ' = ' and kept when the left part is the
characteristics tag; the rest is cut at the first ':' into an untrimmed key
and a stripped value (no colon: the whole rest is the key, the value '').
Values of a repeated key are joined with LF in line order.

Records are cut into lines where they are read, and a batch of tagged lines
at a time goes through vectorised Arrow functions, so building the attribute
map of a sample needs no shuffle.
``extract_sample_attributes`` gives the same lines as a long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.text import WS, WS_CHARS, strip

TAG = "!Sample_characteristics_ch1"
TAG_PREFIX = TAG + " = "


def _key_of(rest: Column) -> Column:
    return F.substring_index(rest, ":", 1)


def _value_of(rest: Column) -> Column:
    # Everything after the first ':', stripped; '' when there is no colon.
    after = F.when(F.locate(":", rest) > 0,
                   F.substring(rest, F.locate(":", rest) + 1, F.length(rest) + 1)).otherwise(F.lit(""))
    return strip(after)


def _lines(body: Column) -> Column:
    return F.split(body, "\n")


def _line_parser(keys: list[str] | None, merge: bool):
    """Function from batches of lines to the (key, value) entries of each record, or to its map if ``merge``.

    It holds all that it uses, so that Python workers need no module of this package.
    """
    tag, white, chosen = TAG_PREFIX, WS_CHARS, keys

    def parse(lines):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def joined(row, key, value):
            """Values of a repeated key joined with LF, at the place of the first one."""
            codes = key.dictionary_encode()
            _, first, group = np.unique(row * len(codes.dictionary) + codes.indices.to_numpy(), return_index=True, return_inverse=True)
            if len(first) == len(row):
                return row, key, value
            lead = first[group]
            order, heads = np.argsort(lead, kind="stable"), np.sort(first)
            ends = np.append(np.searchsorted(lead[order], heads), len(row)).astype("int32")
            together = pa.ListArray.from_arrays(pa.array(ends), value.take(pa.array(order)))
            return row[heads], key.take(pa.array(heads)), pc.binary_join(together, "\n")

        text = pc.utf8_trim(lines.flatten(), characters=white)
        tagged = pc.starts_with(text, pattern=tag)
        row = pc.list_parent_indices(lines).filter(tagged)
        # Key and value, or the key alone where there is no colon.
        parts = pc.split_pattern(pc.utf8_slice_codeunits(text.filter(tagged), start=len(tag)), pattern=":", max_splits=1)
        key = pc.list_element(parts, 0) if len(parts) else pa.array([], pa.string())
        if chosen is not None:
            wanted = pc.is_in(key, value_set=pa.array(chosen, key.type))
            row, parts, key = row.filter(wanted), parts.filter(wanted), key.filter(wanted)
        after = pc.list_slice(parts, start=1, stop=2, return_fixed_size_list=False)
        value = pc.utf8_ltrim(pc.binary_join(after, ""), characters=white)
        row = row.to_numpy().astype("int64")
        if merge and len(row):
            row, key, value = joined(row, key, value)
        ends = pa.array(np.searchsorted(row, np.arange(len(lines) + 1)).astype("int32"))
        missing = lines.is_null()
        if merge:
            return pa.MapArray.from_arrays(ends, key, value, mask=missing)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([key, value], ["key", "value"]), mask=missing)
    return parse


def _tagged_lines(body) -> Column:
    """Lines that may be characteristic lines; long free text stays behind after a plain substring test."""
    body = F.col(body) if isinstance(body, str) else body
    return F.filter(_lines(body), lambda l: l.contains(TAG_PREFIX))


def characteristic_entries(body, keys: list[str] | None = None) -> Column:
    """Array of (key, value) structs of the characteristic lines, in line order; of the given keys only, if any."""
    return F.arrow_udf(_line_parser(keys, merge=False), "array<struct<key:string,value:string>>")(_tagged_lines(body))


def with_attribute_map(df: DataFrame, body: str = "body", out: str = "attributes",
                       keys: list[str] | None = None) -> DataFrame:
    """Add the attribute map of each record, of the given keys only, if any; NULL body gives a NULL map.

    Values of a repeated key are joined with LF in line order.
    """
    built = F.arrow_udf(_line_parser(keys, merge=True), "map<string,string>")(_tagged_lines(body))
    return df.select(*df.columns, built.alias(out))


def extract_sample_attributes(records: DataFrame) -> DataFrame:
    """Long table (sample_id, captured_at, pos, key, value), one row per kept line."""
    lines = records.select("sample_id", "captured_at",
                           F.posexplode(_lines(F.col("body"))).alias("pos", "line"))
    s = strip("line")
    kept = lines.where(s.startswith(TAG_PREFIX)).select(
        "sample_id", "captured_at", F.col("pos").cast("long").alias("pos"),
        F.substring(s, len(TAG_PREFIX) + 1, F.length(s) + 1).alias("rest"))
    return kept.select("sample_id", "captured_at", "pos", _key_of(F.col("rest")).alias("key"),
                       _value_of(F.col("rest")).alias("value"))


def newest_attributes(records: DataFrame, keys: list[str] | None = None, **more: Column) -> DataFrame:
    """(sample_id, attributes) of each sample's newest capture, with ``more`` columns of that record.

    Records are parsed before the newest one is picked, so only attributes are
    shuffled, never the long free text. Captures of one time are copies; a
    hash of the body only makes the choice total. Jobs that read a few
    attributes name their ``keys``, and no others are shuffled.
    """
    parsed = with_attribute_map(records.select(
        "sample_id", "captured_at", "body", F.xxhash64("body").alias("_digest"),
        *[column.alias(name) for name, column in more.items()]), keys=keys).drop("body")
    newest = parsed.groupBy("sample_id").agg(F.max_by(
        F.struct("attributes", *more), F.struct("captured_at", "_digest")).alias("_newest"))
    return newest.select("sample_id", "_newest.*")


def merge_repeated_attributes(newest: DataFrame) -> DataFrame:
    """(sample_id, key, value) from attribute maps, in which repeated keys are merged in order."""
    return newest.select("sample_id", F.explode("attributes").alias("key", "value"))


def widen_attributes(newest: DataFrame, keys: list[str], names: dict | None = None) -> DataFrame:
    """One row per sample with one column per chosen key of its attribute map (NULL where absent)."""
    names = names or {}
    amap = F.col("attributes")
    return newest.select("sample_id", *[F.try_element_at(amap, F.lit(k)).alias(names.get(k, k))
                                        for k in keys])


def attribute_changes(records: DataFrame) -> DataFrame:
    """Attribute values that differ between consecutive distinct captures of a sample.

    Captures of a sample are ordered by time (equal times are copies of one
    record, so the body digest only makes the order total). A capture whose
    body equals the previous one is skipped, which makes its predecessor's
    body the one to compare with. Records are parsed to attribute maps before
    the shuffle, so only the maps and a 32-byte digest move, never the long
    free-text bodies. Rows: (sample_id, changed_at, key, old_value, new_value)
    for every key present in either capture whose value differs; an absent
    key reads as NULL.
    """
    parsed = with_attribute_map(records.select(
        "sample_id", "captured_at", "body", F.sha2(F.col("body"), 256).alias("digest"))).drop("body")
    order = Window.partitionBy("sample_id").orderBy("captured_at", "digest")
    paired = parsed.select(
        "sample_id", "captured_at", "digest", "attributes",
        F.lag("digest").over(order).alias("prev_digest"),
        F.lag("attributes").over(order).alias("prev_attributes"))
    changed = paired.where(F.col("prev_digest").isNotNull() & (F.col("digest") != F.col("prev_digest")))
    keys = F.array_union(F.map_keys("prev_attributes"), F.map_keys("attributes"))
    per_key = changed.select("sample_id", F.col("captured_at").alias("changed_at"),
                             "prev_attributes", "attributes", F.explode(keys).alias("key"))
    old = F.try_element_at(F.col("prev_attributes"), F.col("key"))
    new = F.try_element_at(F.col("attributes"), F.col("key"))
    return per_key.where(~old.eqNullSafe(new)).select(
        "sample_id", "changed_at", "key", old.alias("old_value"), new.alias("new_value"))


def attribute_profile(newest: DataFrame, known_keys: list[str]) -> DataFrame:
    """Per attribute key: how many samples have it, its commonest value and the keys spelled alike.

    Values are counted before the keys are, so a key that all samples share is
    one row per distinct value by then. Keys are alike if they differ only in
    case, white space, '_' and '-'. ``known_keys`` are those that cleaning reads.
    """
    values = merge_repeated_attributes(newest).groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value") != ""
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), F.col("value").alias("value"))))
    profile = values.groupBy("key").agg(
        F.sum("n").alias("n_samples"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("n_filled"),
        F.count(F.when(filled, True)).alias("n_values"), top.alias("_top"))
    spelling = F.regexp_replace(F.lower("key"), f"{WS}|[_-]", "")
    alike = profile.groupBy(spelling.alias("_spelling")).agg(F.collect_list(F.struct(*profile.columns)).alias("_keys"))
    each = alike.select(F.sort_array("_keys.key").alias("_alike"), F.explode("_keys").alias("_own")).select("_alike", "_own.*")
    return each.select(
        "key", "n_samples", "n_filled", "n_values", F.col("_top.value").alias("top_value"),
        F.coalesce(-F.col("_top.n"), F.lit(0)).alias("n_top"),
        F.array_remove("_alike", F.col("key")).alias("similar_keys"), F.col("key").isin(known_keys).alias("in_clean_samples"))
