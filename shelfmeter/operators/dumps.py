"""Parse rows from SQL dumps of a harvester's record table.

Single-line statements, the common case, are parsed without a shuffle. Multiline statements are never reassembled
in one task: each line is split at the start of its first tuple, and the fragments are grouped into pieces made of
whole tuples. A statement is kept only if all of its pieces are well formed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, union_all
from shelfmeter.operators.ordering import with_running_line_aggregates
from shelfmeter.operators.skew import salted_join
from shelfmeter.workspace import snapshot

# Prefix the portal adds to a harvester's identifiers.
HARVESTED_PREFIX = "oai:dnet:"

# Possessive quantifiers prevent recursion in the JVM regex engine, regardless of line or value length.
_INSERT_PREFIX = r"\AINSERT INTO `[^`]+` VALUES"
_QUOTED = r"'(?:[^'\\]++|\\(?s:.))*+'"
_VALUE = rf"(?:{_QUOTED}|[^'(),;\\]++)"
_TUPLE = rf"\({_VALUE}(?:,{_VALUE})*+\)"
_WHITESPACE = r"\p{IsWhite_Space}"


def parse_dump_records(lines: DataFrame) -> DataFrame:
    """The `identifier` and `record` of each (id, identifier, record) tuple, and its `place` in the dumps.

    Tuples of another length or with a NULL identifier are skipped. A NULL record becomes empty text.
    """
    values = F.col("values")
    valid_tuples = parse_dump_tuples(lines).filter(
        (F.size(values) == 3) & (F.get(values, 1) != "NULL")
    )
    return valid_tuples.select(
        F.concat(F.lit(HARVESTED_PREFIX), _unquote(values[1])).alias("identifier"),
        F.when(values[2] == "NULL", "").otherwise(_unquote(values[2])).alias("record"),
        "place",
    )


def parse_dump_tuples(lines: DataFrame) -> DataFrame:
    """Extract each tuple's `values`, still quoted, from every complete and well-formed INSERT statement."""
    lines = lines.select(
        "file_name",
        "line_no",
        F.col("line").rlike(_INSERT_PREFIX).alias("opens"),
        F.col("line").endswith(");").alias("closes"),
        F.regexp_replace("line", _INSERT_PREFIX, "").alias("text"),
    )
    single_line = _validate_pieces(
        lines.filter(_is_complete_statement()).withColumnRenamed("line_no", "piece")
    ).filter("well_formed")
    parts = [single_line]
    multiline_files = snapshot(
        lines.filter(F.col("opens") & ~F.col("closes")).select("file_name").distinct()
    )
    if not multiline_files.isEmpty():
        parts.append(
            _valid_multiline_pieces(
                lines.join(broadcast_if_small(multiline_files), "file_name")
            )
        )
    pieces = union_all(part.select("file_name", "piece", "text") for part in parts)
    tuples = pieces.select(
        "file_name",
        "piece",
        F.posexplode(_find_all("text", _TUPLE)).alias("position", "tuple"),
    )
    # The explode blocks predicate pushdown. Otherwise each pushed filter would parse the tuple again.
    values = F.explode(F.array(_find_all("tuple", _VALUE)))
    return tuples.select(
        values.alias("values"),
        F.struct("file_name", "piece", "position").alias("place"),
    )


def _is_complete_statement() -> Column:
    return F.col("opens") & F.col("closes")


def _validate_pieces(pieces: DataFrame) -> DataFrame:
    """Remove unquoted whitespace from `text` and add a `well_formed` flag."""
    stripped = pieces.withColumn(
        "text", F.regexp_replace("text", f"({_QUOTED})|{_WHITESPACE}++", "$1")
    )
    is_valid_final = F.col("text").rlike(rf"\A{_TUPLE}(?:,{_TUPLE})*+;\z")
    is_valid_nonfinal = F.col("text").rlike(rf"\A(?:{_TUPLE},)*+\z")
    return stripped.withColumn(
        "well_formed",
        F.when(F.col("closes"), is_valid_final).otherwise(is_valid_nonfinal),
    )


def _valid_multiline_pieces(lines: DataFrame) -> DataFrame:
    """Return the pieces of multiline statements that are complete and entirely well formed."""
    # Single-line statements only serve to terminate the previous statement here, so avoid shuffling their text.
    pruned_lines = lines.withColumn(
        "text", F.when(_is_complete_statement(), "").otherwise(F.col("text"))
    )
    statement_key = ["file_name", "statement"]
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    pieces = _split_long_statements(pruned_lines).groupBy(*statement_key, "piece")
    pieces = snapshot(
        _validate_pieces(
            pieces.agg(text.alias("text"), F.bool_or("closes").alias("closes"))
        )
    )
    validity = pieces.groupBy(*statement_key).agg(
        (F.bool_and("well_formed") & F.bool_or("closes")).alias("sound")
    )
    return salted_join(
        pieces, validity.filter(~F.col("sound")), statement_key, "left_anti"
    )


def _split_long_statements(lines: DataFrame) -> DataFrame:
    """Split multiline statements into `text` fragments, tagged with the start lines of their `statement` and `piece`.

    A piece begins at the start of a statement or at a line's first unquoted opening parenthesis. A line starts
    inside a quoted string if its quote parity differs from the parity at the start of the statement.
    """
    line_no = F.col("line_no")
    parity = F.col("parity")
    text = F.col("text")
    offset = F.col("cut")
    unquoted_offset = _first_tuple_offset(text)
    quoted_offset = _first_tuple_offset(F.concat(F.lit("'"), text)) - 1
    offsets = {
        name: F.when(parity == i, unquoted_offset).otherwise(quoted_offset)
        for i, name in enumerate(["even_cut", "odd_cut"])
    }
    markers = {
        "opened": F.when(F.col("opens"), F.struct(line_no, parity)),
        "closed": F.when(F.col("closes"), line_no),
        "even_start": F.when(F.col("even_cut").isNotNull(), line_no),
        "odd_start": F.when(F.col("odd_cut").isNotNull(), line_no),
    }
    marked = with_running_line_aggregates(
        snapshot(_with_quote_parity(lines).withColumns(offsets)), maxima=markers
    )
    marked = marked.filter(~_is_complete_statement()).withColumn(
        "opened", F.greatest("opened", markers["opened"])
    )

    def select_by_parity(name: str) -> Column:
        return F.when(F.col("opened.parity") == 0, F.col(f"even_{name}")).otherwise(
            F.col(f"odd_{name}")
        )

    def make_fragment(piece: Column, content: Column, closes: Column) -> Column:
        return F.struct(
            piece.alias("piece"), content.alias("text"), closes.alias("closes")
        )

    statement = F.col("opened.line_no")
    closes = F.col("closes")
    statement_lines = marked.filter(
        statement.isNotNull()
        & (F.col("closed").isNull() | (F.col("closed") < statement))
    )
    current_piece = F.greatest(statement, select_by_parity("start"))
    head = make_fragment(current_piece, F.left(text, offset), F.lit(False))
    tail = make_fragment(line_no, F.substr(text, offset + 1), closes)
    unsplit = F.when(
        F.col("opens") | offset.isNull(),
        F.array(make_fragment(current_piece, text, closes)),
    )
    tagged = statement_lines.withColumns(
        {"cut": select_by_parity("cut"), "statement": statement}
    )
    return tagged.select(
        "file_name",
        "line_no",
        "statement",
        F.inline(unsplit.otherwise(F.array(head, tail))),
    )


def _first_tuple_offset(text: Column) -> Column:
    """Return the 0-based offset of the first unquoted opening parenthesis, or null if there is none."""
    return (
        F.nullif(
            F.length(
                F.regexp_extract(text, rf"\A(?:{_QUOTED}|[^'(\\]++|\\(?s:.))*+\(", 0)
            ),
            F.lit(0),
        )
        - 1
    )


def _with_quote_parity(lines: DataFrame) -> DataFrame:
    """Add the `parity` of the number of unescaped quotes in the file before each line."""
    quote_count = F.length(F.regexp_replace("text", r"(?s)\\.?|[^'\\]++", ""))
    with_counts = with_running_line_aggregates(lines, totals={"quotes": quote_count})
    return with_counts.withColumn("parity", F.col("quotes").bitwiseAND(1)).drop(
        "quotes"
    )


def _find_all(column: str, pattern: str) -> Column:
    return F.regexp_extract_all(column, F.lit(pattern), 0)


def _unquote(value: Column) -> Column:
    inner = F.substr(value, F.lit(2), F.length(value) - 2)
    return F.when(
        value.startswith("'"), F.regexp_replace(inner, r"(?s)\\(.)", "$1")
    ).otherwise(value)


def latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate `parse_dump_records` output by identifier, keeping the last non-empty `record` by file and line."""
    nonempty = records.filter(F.col("record") != "")
    return nonempty.groupBy("identifier").agg(
        F.max_by("record", "place").alias("record")
    )
