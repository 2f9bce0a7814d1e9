"""Reader for Latin-1 CSV files whose headers vary between files.

Spark's CSV reader maps columns by position, cannot split files with quoted line breaks, and does not
expose a record's position in its file. Ingestion needs mapping by name, splittable reads and record
positions, so this module parses records with column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.keys import union_labelled
from tillbook.operators.lookup import flag_members, lookup
from tillbook.operators.ordered import OrderedRows
from tillbook.runtime.files import literal_pattern
from tillbook.runtime.scratch import materialize, materialize_if_large
from tillbook.schema import FLAT_FIELDS

ENCODING = "ISO-8859-1"

# A field is quoted only if it starts with a quote. Within a quoted field, quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def read_csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as an extract, with records numbered in file name order. See `parse_records`."""
    return parse_records(read_records(spark, folder))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse raw records (`record_no`, `file_name`, `raw_bytes`) into an extract of twenty string fields.

    Each file's first record is its header, and fields are mapped by header name. A record is `malformed`
    if the header is missing a column, its field count differs from the header's, or it is flagged
    `is_unclosed`. Malformed records keep their `raw_text` and have null fields. If the input has a
    `may_be_first` column, only the flagged records are considered as headers.
    """
    is_unclosed = "is_unclosed" if "is_unclosed" in records_df.columns else "false"
    candidates_df = (
        records_df.filter("may_be_first")
        if "may_be_first" in records_df.columns
        else records_df
    )
    header_keys_df = materialize_if_large(
        candidates_df.groupBy("file_name").agg(F.min("record_no").alias("record_no"))
    )
    positions = ", ".join(
        f"int(array_position(cells, '{header_name}'))" for header_name in FLAT_FIELDS
    )
    headers_df = _with_cells(
        candidates_df.join(header_keys_df, ["file_name", "record_no"], "left_semi")
    ).selectExpr(
        "file_name",
        "record_no as header_no",
        "size(cells) as width",
        f"array({positions}) as positions",
    )
    data_df = lookup(records_df, materialize_if_large(headers_df), "file_name").filter(
        f"record_no != header_no or {is_unclosed}"
    )
    field_exprs = [
        f"if(malformed, null, cells[positions[{index}] - 1]) as {field.name}"
        for index, field in enumerate(FLAT_FIELDS.values())
    ]
    return (
        _with_cells(data_df)
        .selectExpr(
            "*",
            f"size(cells) != width or array_contains(positions, 0) or {is_unclosed} as malformed",
        )
        .selectExpr(
            "record_no",
            "file_name",
            "malformed",
            "if(malformed, text, null) as raw_text",
            *field_exprs,
        )
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as raw CSV records. Files of any size are read in input splits.

    Records end at an unquoted LF or CRLF, and blank lines are skipped. `record_no` increases across
    files in file name order. Only files with quoted line breaks are shuffled. An unclosed quote turns
    the rest of its file into one record, which is flagged `is_unclosed` and truncated to its first line.
    `may_be_first` flags a small set of header candidates that includes the first record of every file.
    """
    lines_df, multiline_files_df = _read_numbered_lines(spark, folder)
    records_df = lines_df.withColumnRenamed("opens", "is_unclosed")
    if not multiline_files_df.isEmpty():
        annotated_df = materialize(
            _with_record_starts(
                lookup(lines_df, multiline_files_df, "file_name", "left_semi")
            )
        )
        records_df = lookup(
            records_df, multiline_files_df, "file_name", "left_anti"
        ).unionByName(_merge_multiline_records(annotated_df))
    return (
        records_df.withColumn(
            "text",
            F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"),
        )
        .filter("text != ''")
        .withColumn("raw_bytes", F.encode("text", ENCODING))
        .selectExpr(
            "line_no as record_no",
            "file_name",
            "raw_bytes",
            "is_unclosed",
            "may_be_first",
        )
    )


def _read_numbered_lines(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines and the names of the files in which any line has an unclosed quote.

    Each line has a global `line_no`, its `text`, and an `opens` flag for an unclosed quote. The first
    non-blank line of each input split is flagged `may_be_first`. Those lines come from the per-split
    statistics, so filtering on that flag avoids rescanning the other lines.
    """
    raw_df = spark.read.text(literal_pattern(folder), lineSep="\n").selectExpr(
        "monotonically_increasing_id() as line_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name",
        "_metadata.file_block_start as split_start",
        f"decode(binary(value), '{ENCODING}') as text",
    )
    lines_df = materialize(
        raw_df.withColumn("opens", _has_unclosed_quote(F.col("text")))
    )
    # Line IDs are consecutive within a split, so one offset per split converts them to global line numbers.
    split_keys = ["file_name", "split_start"]
    split_stats_df = materialize_if_large(
        lines_df.groupBy(*split_keys).agg(
            F.min("line_id").alias("first_id"),
            F.count("*").alias("size"),
            F.expr(
                r"min(struct(line_id, text, opens)) filter (where text not in ('', '\r')) as head"
            ),
            # `collect_set` makes Spark use hash aggregation; with `any` it would sort all lines, including their text.
            F.array_contains(F.collect_set("opens"), True).alias("is_multiline"),
        )
    )
    sizes_df = split_stats_df.select(
        *split_keys, "first_id", "size", F.col("head.line_id").alias("head_id")
    )
    offsets = OrderedRows.of(sizes_df, split_keys).with_preceding(
        totals={"lines_before": F.col("size")}
    )
    first_lines_df = split_stats_df.filter("head is not null").select(
        "head.*", *split_keys
    )
    flagged_df = union_labelled(
        "may_be_first", {True: first_lines_df, False: lines_df}
    ).select(*lines_df.columns, "may_be_first")
    numbered_df = (
        lookup(flagged_df, materialize(offsets.to_df()), split_keys)
        .filter("may_be_first or line_id is distinct from head_id")
        .selectExpr(
            "lines_before + line_id - first_id + 1 as line_no",
            "file_name",
            "text",
            "opens",
            "may_be_first",
        )
    )
    return numbered_df, materialize(
        split_stats_df.filter("is_multiline").select("file_name").distinct()
    )


def _has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted field.

    Skips the regex for lines that have no quotes or end with an unambiguous closing quote.
    """
    is_closed = line.endswith('"') & ~(
        line.endswith('""') | line.endswith(',"') | (line == '"')
    )
    return line.contains('"') & ~is_closed & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def _with_record_starts(lines_df: DataFrame) -> DataFrame:
    """Annotate each line with the line number at which its record starts (`start`).

    `is_part` flags lines of a multiline record, and `ends_open` flags lines that end inside quotes.

    Each line is matched twice, assuming it starts outside and inside quotes. If both matches end in the
    same quote state, the line resets the state regardless of earlier lines. If both invert the state,
    the line toggles it. A line's initial state is therefore the last reset state with all later toggles applied.
    """
    flagged_df = lines_df.withColumn(
        "stays_open",
        F.col("text").rlike(
            rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
        ),
    )
    # The reset state (`settled`) is forward-filled relative to the toggle count's parity. Files start outside quotes.
    is_toggled = "(flips % 2 = 1)"
    starts_in_quotes = f"(coalesce(settled, false) != {is_toggled})"
    return (
        OrderedRows.of(flagged_df, ["line_no"], within=["file_name"])
        .with_preceding(totals={"flips": F.expr("int(opens and not stays_open)")})
        .with_preceding(
            latest={
                "settled": F.expr(
                    f"if(opens = stays_open, opens != {is_toggled}, null)"
                )
            }
        )
        .with_preceding(
            latest={"opened_at": F.expr(f"if({starts_in_quotes}, null, line_no)")}
        )
        .to_df()
        .selectExpr(
            "line_no",
            "file_name",
            "text",
            "may_be_first",
            f"if({starts_in_quotes}, opened_at, line_no) as start",
            f"{starts_in_quotes} or opens as is_part",
            f"if({starts_in_quotes}, stays_open, opens) as ends_open",
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each record's lines into one row, numbered by its first line. Unclosed records keep only that line."""
    parts_df = lines_df.filter("is_part")
    records_df = parts_df.groupBy("start").agg(
        F.bool_and("ends_open").alias("is_unclosed")
    )
    merged_df = (
        flag_members(
            parts_df,
            materialize_if_large(records_df.filter("is_unclosed")),
            "start",
            "is_unclosed",
        )
        .filter("not is_unclosed or line_no = start")
        .groupBy("file_name", F.col("start").alias("line_no"), "is_unclosed")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') as text"
            )
        )
        .withColumn("may_be_first", F.lit(True))
    )
    return (
        lines_df.filter("not is_part")
        .withColumn("is_unclosed", F.lit(False))
        .select(*merged_df.columns)
        .union(merged_df)
    )


def _with_cells(records_df: DataFrame) -> DataFrame:
    """Add each record's decoded `text` and a `cells` array of its unquoted field values.

    Most records quote either all fields or none, and contain no embedded quotes or line breaks. These
    are split directly on the delimiter, which is much faster than matching each field with a regex.
    """
    all_quoted_expr = r"""replace(substr(text, 2, length(text) - 2), '","', '\n')"""
    matches_expr = (
        rf"""regexp_extract_all(text || ',', r'\G((?>{_FIELD_PATTERN}|[^,]*+)),')"""
    )
    needs_regex = r"""contains(text, '\n') or contains(one_a_line, '"')"""
    cells_expr = rf"if({needs_regex}, transform({matches_expr}, cell -> {_unquote_expr('cell')}), split(one_a_line, '\n'))"
    return (
        records_df.withColumn("text", F.decode("raw_bytes", ENCODING))
        .withColumn(
            "one_a_line",
            F.expr(
                rf"""if(text like '"%"', {all_quoted_expr}, replace(text, ',', '\n'))"""
            ),
        )
        .withColumn("cells", F.expr(cells_expr))
    )


def _unquote_expr(cell: str) -> str:
    return f"""if({cell} like '"%"', replace(substr({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""
