"""Validated ingest of delivered files and key-value records.

The inputs are the delivery manifest (one row per file: path, header cells,
aliases, lab, timestamps), the delivered lines (cells by position, all text)
and the key-value records of json deliveries. The steps are:

1. pick the reader by file extension; unsupported formats are rejected;
2. resolve each canonical column to a header position per file (caller
   aliases first, then positional ``col_N`` names, then synonyms);
3. clean every cell with the column's rule and keep lines where all of them
   clean; set the other non-blank lines aside with the first failing column;
4. keep, per id, the first valid line by (received_at, file_id, order).

Which columns are needed and how their cells clean is up to a ``Spec``; the
default one is the cytology sample with its nine features.

Column resolution works on header cells (a few per file) and is joined to the
lines by ``file_id``, hashed in each partition; AQE splits skewed files (one
legacy export may hold a large share of all lines).
"First per id" is a ``min(struct(...))`` aggregate, so a hot id is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..spec import (
    CANONICAL_COLUMNS,
    DELIMITED_FORMATS,
    FEATURES,
    HEADER_SYNONYMS,
    RECORD_CLASS_KEYS,
    RECORD_FORMATS,
    RECORD_ID_KEYS,
    SAMPLES,
    SUPPORTED_FORMATS,
    WORKBOOK_FORMATS,
    Spec,
)

CELLS = [f"cell_{i}" for i in range(12)]
LINE_FORMATS = ("delimited", "workbook")  # as ``with_format`` names them
SAMPLE_COLUMNS = SAMPLES.sample_columns


def raw(canonical: str) -> str:
    return f"raw_{canonical}"


def _synonym_map(spec: Spec) -> Column:
    pairs = []
    for canonical in spec.columns:
        for spelling in (canonical, *HEADER_SYNONYMS.get(canonical, ())):
            pairs += [F.lit(spelling), F.lit(canonical)]
    return F.create_map(*pairs)


def _positional(cell: Column) -> Column:
    """The canonical column a cell names positionally (exactly ``col_N``), else null."""
    index = F.regexp_extract(cell, r"^col_([0-9]+)$", 1)
    canon = F.array(*[F.lit(c) for c in CANONICAL_COLUMNS])
    return F.when(cell.rlike(r"^col_([0-9]|10)$"), F.element_at(canon, index.cast("int") + 1))


def with_format(files: DataFrame) -> DataFrame:
    """Adds ``ext`` (lower-cased extension) and ``format`` (delimited/workbook/records/unsupported)."""
    ext = C.file_extension(F.col("path"))
    fmt = (
        F.when(ext.isin(*DELIMITED_FORMATS), "delimited")
        .when(ext.isin(*WORKBOOK_FORMATS), "workbook")
        .when(ext.isin(*RECORD_FORMATS), "records")
        .otherwise("unsupported")
    )
    return files.withColumn("ext", ext).withColumn("format", fmt)


def header_cells(files: DataFrame) -> DataFrame:
    """One row per header cell: file_id, 0-based position, raw cell, normalised spelling."""
    return files.where(F.col("header").isNotNull()).select(
        "file_id", F.posexplode("header").alias("position", "cell")
    ).withColumn("spelling", C.header_key(F.col("cell")))


def name_matches(cells: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """Canonical column matched by each cell's own name (positional or synonym), aliases ignored."""
    positional = _positional(F.col("cell"))
    synonym = _synonym_map(spec)[F.col("spelling")]
    return cells.select(
        "*",
        F.coalesce(positional, synonym).alias("canonical"),
        F.when(positional.isNotNull(), "positional").when(synonym.isNotNull(), "synonym").alias("matched_by"),
    )


def resolve_columns(files: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """(file_id, canonical, position, matched_by) for every file with a header and canonical column.

    A cell equal to the file's alias for the column (both trimmed) wins;
    otherwise the leftmost cell that is positionally ``col_N`` or whose
    normalised spelling is a synonym. Unmatched columns have null position.
    """
    cells = header_cells(files)
    by_name = name_matches(cells, spec).where(F.col("canonical").isin(*spec.columns)).select(
        "file_id", "canonical", F.lit(1).alias("priority"), "position", "matched_by"
    )
    # A file's row holds both its header and its aliases, so they meet without a join.
    named = files.where(F.col("header").isNotNull() & F.col("aliases").isNotNull()).select(
        "file_id", "aliases", F.posexplode("header").alias("position", "cell")
    ).select("file_id", "position", "cell", F.explode("aliases").alias("canonical", "alias_name"))
    by_alias = named.where(F.col("canonical").isin(*spec.columns) & (C.trim_ws(F.col("cell")) == C.trim_ws(F.col("alias_name")))).select(
        "file_id", "canonical", F.lit(0).alias("priority"), "position", F.lit("alias").alias("matched_by"))
    best = by_name.unionByName(by_alias).groupBy("file_id", "canonical").agg(
        F.min(F.struct("priority", "position", "matched_by")).alias("m")
    )
    grid = files.where(F.col("header").isNotNull()).select(
        "file_id", F.explode(F.array(*[F.lit(c) for c in spec.columns])).alias("canonical")
    )
    return grid.join(best.hint("merge"), ["file_id", "canonical"], "left").select(
        "file_id", "canonical", F.col("m.position").cast("int").alias("position"), F.col("m.matched_by").alias("matched_by")
    )


def header_spelling_catalog(files: DataFrame) -> DataFrame:
    """Distinct normalised header spellings, the canonical column each names, and how many files use it."""
    matched = name_matches(header_cells(files))
    return matched.groupBy("spelling").agg(
        F.max("canonical").alias("canonical"), F.countDistinct("file_id").alias("files")
    )


def file_positions(files: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """One row per file with a header: its format, timestamps, lab and ``pos_<canonical>`` columns."""
    resolved = resolve_columns(files, spec)
    pivot = resolved.groupBy("file_id").agg(
        *[F.max(F.when(F.col("canonical") == c, F.col("position"))).alias(f"pos_{c}") for c in spec.columns]
    )
    return with_format(files).join(pivot.hint("merge"), "file_id", "left")


def _all_resolved(spec: Spec = SAMPLES) -> Column:
    cond = F.lit(True)
    for c in spec.columns:
        cond = cond & F.col(f"pos_{c}").isNotNull()
    return cond


def loadable_line_files(files: DataFrame, spec: Spec = SAMPLES, formats: Sequence[str] = LINE_FORMATS) -> DataFrame:
    """Files of these formats that have every column of ``spec``."""
    return file_positions(files, spec).where(F.col("format").isin(*formats) & _all_resolved(spec))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with repeated copies counted once (copies agree in every cell)."""
    return lines.dropDuplicates(["file_id", "line_no"])


def resolved_lines(files: DataFrame, lines: DataFrame, copies: bool = False, spec: Spec = SAMPLES,
                   formats: Sequence[str] = LINE_FORMATS) -> DataFrame:
    """Lines of loadable files with ``cells``: the text of each column of ``spec``, in its order.

    ``copies`` keeps repeated copies of a line, which spares a shuffle of all cells
    where only the first line per id counts. A line's cells are in an array
    ``cells`` of any length, or else in the columns CELLS.
    """
    places = F.array(*[F.col(f"pos_{c}") for c in spec.columns]).alias("places")
    known = loadable_line_files(files, spec, formats).select("file_id", "received_at", places)
    line = F.col("cells") if "cells" in lines.columns else F.array(*CELLS)
    whole = (lines if copies else distinct_lines(lines)).select("file_id", "line_no", line.alias("line"))
    cells = [F.get("line", F.get("places", F.lit(i))) for i in range(len(spec.columns))]
    # Spark takes any array for a small value, so it would send all lines to every task; the files are the smaller side.
    return whole.join(known.hint("shuffle_hash"), "file_id").select("file_id", "line_no", "received_at", F.array(*cells).alias("cells"))


def parsed_lines(files: DataFrame, lines: DataFrame, copies: bool = False, spec: Spec = SAMPLES,
                 formats: Sequence[str] = LINE_FORMATS) -> DataFrame:
    """Resolved lines of loadable files with every cell parsed (see ``parse_cells``)."""
    return parse_cells(resolved_lines(files, lines, copies, spec, formats), ["file_id", "line_no", "received_at"], spec)


def parse_cells(resolved: DataFrame, keep: list[str], spec: Spec = SAMPLES) -> DataFrame:
    """Parses ``cells``, one text per column of ``spec``.

    Gives per column c ``raw_<c>`` (the cell), ``miss_<c>`` (null or empty after
    trimming) and ``val_<c>`` (the clean value, null when the cell fails), and for
    the class and the features ``num_<c>``, the number that the cell holds.

    One rule runs over the array of feature cells, so generated code stays small
    for any number of features. The results pass through ``inline``: conditions on
    them can't be moved below it, where each would parse the cells once more.
    """
    n = len(spec.features)
    texts = resolved.select(*keep, "cells", F.lower(C.trim_ws(F.get("cells", F.lit(n + 1)))).alias("class_text"))
    numbers = texts.select("*", C.id_value(F.get("cells", F.lit(0))).alias("id"), C.plain_number(F.col("class_text")).alias("class_number"),
                           F.transform(F.slice("cells", 2, n), C.feature_number).alias("numbers"))
    label = C.class_label(F.col("class_text"), F.col("class_number"), spec)
    found = F.struct(
        "cells", F.transform("cells", C.is_missing).alias("missing"), F.col("id").alias("val_id"), "numbers",
        F.transform("numbers", lambda x: C.within(x, spec.low, spec.high)).alias("values"), F.col("class_number").alias("num_class"),
        label.alias("val_class"))
    parsed = numbers.select(*keep, F.inline(F.array(found)))
    return parsed.select(
        *keep, "val_id", "val_class", "num_class",
        *[F.get("cells", F.lit(i)).alias(raw(c)) for i, c in enumerate(spec.columns)],
        *[F.get("missing", F.lit(i)).alias(f"miss_{c}") for i, c in enumerate(spec.columns)],
        *[F.get(source, F.lit(i)).alias(f"{name}_{f}") for source, name in (("numbers", "num"), ("values", "val")) for i, f in enumerate(spec.features)],
    )


def _is_blank(spec: Spec = SAMPLES) -> Column:
    cond = F.lit(True)
    for c in spec.columns:
        cond = cond & F.col(f"miss_{c}")
    return cond


def typed_lines(parsed: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """Every line as a typed sample, with nulls where a cell fails."""
    values = [F.col("val_id").alias("id"), *[F.col(f"val_{f}").alias(f) for f in spec.features], F.col("val_class").alias("label")]
    return parsed.select("file_id", "line_no", "received_at", *values)


def clean_lines(parsed: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """Typed samples of the lines whose id, class and features all clean."""
    return typed_lines(parsed, spec).na.drop("any", subset=spec.sample_columns)


def quarantine_lines(parsed: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """Non-blank lines that fail cleaning, with the first failing column (id, class, then features) and its raw text."""
    failed = F.coalesce(*[
        F.when(F.col(f"val_{c}").isNull(), F.struct(F.lit(c).alias("reason"), F.col(raw(c)).alias("raw_value")))
        for c in ("id", "class", *spec.features)
    ])
    flagged = parsed.where(~_is_blank(spec)).select("file_id", "line_no", failed.alias("failed"))
    return flagged.where("failed is not null").select("file_id", "line_no", "failed.reason", "failed.raw_value")


def cell_statuses(parsed: DataFrame) -> DataFrame:
    """(canonical, kind) for every resolved cell of a non-blank line.

    missing: null or empty after trimming; unparsable: not a plain decimal
    number (for class: not a recognised word either); out_of_range: a number
    that fails the column's range; ok otherwise.
    """
    def kind(c: str) -> Column:
        miss, val = F.col(f"miss_{c}"), F.col(f"val_{c}")
        number = F.lit(None) if c == "id" else F.col(f"num_{c}")
        return F.when(miss, "missing").when(val.isNotNull(), "ok").when(number.isNotNull(), "out_of_range").otherwise("unparsable")

    status = F.array(*[F.struct(F.lit(c).alias("canonical"), kind(c).alias("kind")) for c in CANONICAL_COLUMNS])
    return parsed.where(~_is_blank()).select(F.explode(status).alias("s")).select("s.canonical", "s.kind")


def records_to_samples(records: DataFrame, files: DataFrame) -> DataFrame:
    """Typed samples from key-value records of json deliveries; invalid records vanish."""
    return typed_records(records, files).na.drop("any", subset=SAMPLE_COLUMNS)


def typed_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every key-value record of json deliveries as a typed sample, with nulls where a value is absent or fails.

    Keys match exactly after turning ``-`` into ``_``; the file's alias for a
    column is tried first. Id: the first present of id, sample_code_number,
    sample_id, as plain decimal text truncated toward zero. Class: the first
    present class key whose value is benign, malignant, 2 or 4. Feature: the
    canonical key, plain decimal text truncated toward zero, kept if 1..10.

    The keys of a record are normalised once into an array beside its values;
    every lookup is then a built-in ``array_position`` (the first entry with
    that key), so no per-key lambda runs over the map.
    """
    json_files = with_format(files).where(F.col("format") == "records").select("file_id", "aliases", "received_at")
    # Maps count as small values too: without the hint, all records may be sent to every task.
    df = records.join(json_files.hint("shuffle_hash"), "file_id").select(
        "record_id", "file_id", "received_at", "aliases",
        F.transform(F.map_keys("fields"), lambda k: F.replace(k, F.lit("-"), F.lit("_"))).alias("_keys"),
        F.map_values("fields").alias("_values"),
    )

    def alias_key(canonical: str) -> Column:
        return F.replace(F.col("aliases")[F.lit(canonical)], F.lit("-"), F.lit("_"))

    def index_of(key: Column) -> Column:
        """1-based index of the first entry named ``key``; null when absent."""
        pos = F.array_position(F.col("_keys"), key)
        return F.when(pos > 0, pos)

    def first_present(keys: list[Column]) -> Column:
        return F.coalesce(*[index_of(k) for k in keys])

    def value_at(index: Column) -> Column:
        return F.element_at(F.col("_values"), index.cast("int"))

    id_index = first_present([alias_key("id"), *[F.lit(k) for k in RECORD_ID_KEYS]])
    id_text = C.trim_ws(value_at(id_index))
    sample_id = C.truncated(id_text)

    class_keys = [alias_key("class"), *[F.lit(k) for k in RECORD_CLASS_KEYS]]
    label = F.coalesce(*[C.record_label_value(value_at(index_of(k))) for k in class_keys])

    features = [C.record_feature_value(value_at(first_present([alias_key(f), F.lit(f)]))).alias(f) for f in FEATURES]

    return df.select("record_id", "file_id", "received_at", sample_id.alias("id"), *features, label.alias("label"))


def first_per_id(rows: DataFrame, order: list[str], payload: list[str], key: Sequence[str] = ("id",)) -> DataFrame:
    """Per ``key``, the row first by ``order``; a partial-aggregating min over a struct."""
    best = rows.groupBy(*key).agg(F.min(F.struct(*order, *payload)).alias("_first"))
    return best.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + payload])


def ingest_rows(clean: DataFrame, records: DataFrame) -> DataFrame:
    """Valid lines and records tagged with received_at and their order within the file."""
    lines = clean.select("received_at", "file_id", F.col("line_no").alias("source_order"), *SAMPLE_COLUMNS)
    recs = records.select("received_at", "file_id", F.col("record_id").alias("source_order"), *SAMPLE_COLUMNS)
    return lines.unionByName(recs)


def keep_first_valid(tagged: DataFrame) -> DataFrame:
    """One row per id: the first valid delivery by (received_at, file_id, source_order)."""
    first = first_per_id(tagged, ["received_at", "file_id", "source_order"], [c for c in SAMPLE_COLUMNS if c != "id"])
    return first.select(*SAMPLE_COLUMNS, "file_id", "source_order", "received_at")


def rejected(files: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Files that cannot load: unsupported_format, missing_column (naming them) or no_rows."""
    pos = file_positions(files)
    missing = F.concat_ws(",", *[F.when(F.col(f"pos_{c}").isNull(), F.lit(c)) for c in CANONICAL_COLUMNS])
    line_files = lines.select("file_id").distinct().withColumn("_lines", F.lit(True))
    record_files = records.select("file_id").distinct().withColumn("_records", F.lit(True))
    df = pos.join(line_files, "file_id", "left").join(record_files, "file_id", "left")
    has_rows = F.coalesce(F.col("_lines"), F.lit(False)) | F.coalesce(F.col("_records"), F.lit(False))
    reason = (
        F.when(F.col("format") == "unsupported", "unsupported_format")
        .when(F.col("format").isin("delimited", "workbook") & ~_all_resolved(), "missing_column")
        .when(~has_rows, "no_rows")
    )
    out = df.select(
        "file_id", "path", reason.alias("reason"),
        F.when(reason == "missing_column", missing).alias("missing"),
    )
    return out.where(F.col("reason").isNotNull())


__all__ = [
    "SUPPORTED_FORMATS",
    "with_format",
    "resolve_columns",
    "header_spelling_catalog",
    "resolved_lines",
    "clean_lines",
    "quarantine_lines",
    "records_to_samples",
    "ingest_rows",
    "keep_first_valid",
    "rejected",
]
