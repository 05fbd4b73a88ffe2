"""Shred XML documents into string records with Spark's built-in parser, entirely in the JVM.

Every public function takes ``files``: one row per document, with ``file_name``, ``xml_text`` and
any other columns, which are passed through. Both batch and streaming DataFrames are supported.

``from_xml`` alone is too lenient for financial data: it ignores the root element's name, stops
reading at the end of the root, matches element names case-insensitively, and misses a bare ``]]>``
that spans a buffer boundary. The private helpers below work around each of these. A document that
may exceed the parser's depth, length or attribute limits is first restructured by
:mod:`~fare_ledger.functions.xml_levels`.
"""

import re
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_xml,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    regexp_replace,
    when,
)

from fare_ledger.functions.xml_levels import restructure_xml, may_exceed_parser_limits
from fare_ledger.schemas import HISTORY_FEED, ROOT_TAG, FeedLayout

# File statuses that fail the job in strict mode.
FILE_ERRORS = ("zero_length", "malformed")

# File statuses of well-formed XML documents.
WELL_FORMED_STATUSES = ("readable", "wrong_root")

# Injected tags and placeholders are randomized so they cannot collide with document content.
_ENVELOPE_TAG = f"_{secrets.token_hex(4).upper()}"
_PACKED_TAG = f"_{secrets.token_hex(4).upper()}"
_BUNDLE_TAG = f"_{secrets.token_hex(4).upper()}"
_FIELD_GROUP_TAG = f"_{secrets.token_hex(4).upper()}"
_ANNEX_TAG = f"_{secrets.token_hex(4).upper()}"
_LESS_THAN_PLACEHOLDER = f"({secrets.token_hex(16)})"

# Randomize the parser's special columns too, or it would fill them from same-named elements.
_OTHER_ROOTS_FIELD = f"_{secrets.token_hex(4).upper()}"
_STRAY_TEXT_FIELD = f"_{secrets.token_hex(4).upper()}"
_UNPARSED = f"_{secrets.token_hex(4).upper()}"

_COMMENT = ("<!--", "-->")
_INSTRUCTION = ("<?", "?>")
_CDATA = ("<![CDATA[", "]]>")
_COMMENT_OR_PI_PATTERN = r"(?><!--.*?-->|<\?.*?\?>)"
_NON_TAG_MARKUP_PATTERN = (
    r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)|<\?.*?(?:\?>|\z)"
)
_XML_DECLARATION_PATTERN = (
    r"""<\?xml\s+version\s*=\s*(["'])[\w.-]+\1"""
    r"""(?:\s+encoding\s*=\s*(["'])[A-Za-z][\w.-]*\2)?"""
    r"""(?:\s+standalone\s*=\s*(["'])(?:yes|no)\3)?\s*\?>"""
)
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "wildcardColName": _OTHER_ROOTS_FIELD,
    "valueTag": _STRAY_TEXT_FIELD,
    "columnNameOfCorruptRecord": _UNPARSED,
}


def parse_documents(files: DataFrame, layout: FeedLayout = HISTORY_FEED) -> DataFrame:
    """Parse each document, adding ``file_status`` and a ``records`` array.

    The status is ``absent``, ``zero_length``, ``malformed``, ``wrong_root`` or ``readable``. Only
    readable documents have records: a truncated file yields none, even if some are intact. Each
    record contains its field values and the name of a repeated field, if any, delimited by U+0001,
    which is not allowed in XML text.
    """
    parsed = files
    for name, expr in _parsing_steps(
        layout.row_tag, tuple(layout.elements.values())
    ).items():
        parsed = parsed.withColumn(name, expr)
    return parsed.selectExpr(*files.columns, "file_status", "records")


def split_records(
    files: DataFrame, layout: FeedLayout = HISTORY_FEED, strict: bool = False
) -> DataFrame:
    """Return one row per record with untrimmed string fields; missing and empty fields are null.

    ``position`` is the record's 1-based index in its file. A file without records yields one row
    with a null position to preserve its ``file_status``. A field that occurs more than once is
    null, and ``repeated_field`` names the alphabetically first such element. With ``strict``, a
    zero-length or malformed file fails the query.
    """
    records = col("records")
    if strict:
        error = raise_error(concat_ws(": ", "file_name", "file_status"))
        records = when(col("file_status").isin(*FILE_ERRORS), error).otherwise(records)
    return (
        parse_documents(files, layout)
        .select("*", posexplode_outer(records).alias("index", "record"))
        .selectExpr("*", "split(record, chr(1)) AS texts")
        .selectExpr(
            *(column for column in files.columns if column != "xml_text"),
            "file_status",
            "index + 1L AS position",
            *(
                f"nullif(texts[{i}], '') AS {column}"
                for i, column in enumerate(layout.columns)
            ),
            f"get(texts, {len(layout.columns)}) AS repeated_field",
        )
    )


def shred_xml(
    files: DataFrame, layout: FeedLayout = HISTORY_FEED, strict: bool = False
) -> DataFrame:
    """Run :func:`split_records`, dropping ``file_status`` and rows for files without records."""
    return (
        split_records(files, layout, strict)
        .filter("position IS NOT NULL")
        .drop("file_status")
    )


@cache
def _parsing_steps(row: str, tags: tuple[str, ...]) -> dict[str, Column]:
    """Build the column expressions that parse ``xml_text`` into records, in dependency order."""
    fields_type = ", ".join(f"{tag}: array<string>" for tag in tags)
    record_type = f"{_PACKED_TAG}: string, {fields_type}"
    field_groups_type = f"{_FIELD_GROUP_TAG}: array<struct<{fields_type}>>"
    bundle_type = f"{_BUNDLE_TAG}: struct<{row}: array<struct<{record_type}, {field_groups_type}>>>"
    schema = f"""
        {ROOT_TAG} array<struct<{row}: array<struct<{record_type}, {bundle_type}>>>>,
        {_ANNEX_TAG} struct<{_ANNEX_TAG}: string>,
        {_OTHER_ROOTS_FIELD} array<string>, {_STRAY_TEXT_FIELD} string, {_UNPARSED} string
    """
    root_count = " + ".join(
        f"zeroifnull(array_size(tree.{name}))"
        for name in (ROOT_TAG, _OTHER_ROOTS_FIELD)
    )
    is_malformed = rf"""
        tree.{_STRAY_TEXT_FIELD} IS NOT NULL
        OR contains(packed_text, '\U0000FFFE') OR contains(packed_text, '\U0000FFFF')
        OR {root_count} != 1
    """
    text = col("packed_text")
    status = (
        when(isnull("xml_text"), "absent")
        .when(col("xml_text") == "", "zero_length")
        .when(isnotnull(f"tree.{_UNPARSED}"), "malformed")
        .when(
            F.expr(is_malformed) | _has_escaped_whitespace_outside_root(text),
            "malformed",
        )
        .when(_has_bare_cdata_end(text), "malformed")
        .when(isnull(f"tree.{ROOT_TAG}"), "wrong_root")
        .otherwise("readable")
    )

    def build_records_sql(element: str) -> str:
        fields = ", ".join(
            f"IF(size({element}.{t}) = 1, {element}.{t}[0], '')" for t in tags
        )
        repeated_cases = " ".join(
            f"WHEN size({element}.{t}) > 1 THEN '{t}'" for t in sorted(tags)
        )
        delimited = f"concat_ws(chr(1), {fields}, CASE {repeated_cases} END)"
        return rf"""
            CASE WHEN {element}.{_PACKED_TAG} IS NULL THEN array(replace({delimited}, '{_LESS_THAN_PLACEHOLDER}', '<'))
                 ELSE split(replace({element}.{_PACKED_TAG}, '\t', chr(1)), ';') END
        """

    bundled_records = (
        f"transform(r.{_BUNDLE_TAG}.{row}, b -> {_flatten_field_groups('b', tags)})"
    )
    records_sql = f"""
        CASE WHEN file_status = 'readable' THEN
            flatten(transform(tree.{ROOT_TAG}[0].{row}, r ->
                CASE WHEN r.{_BUNDLE_TAG} IS NULL THEN {build_records_sql("r")}
                     WHEN r.{_BUNDLE_TAG}.{row} IS NULL THEN array()
                     ELSE flatten(transform({bundled_records}, b -> {build_records_sql("b")})) END))
        END
    """
    escaped_text = _escape_tags_in_section(
        _INSTRUCTION, _escape_tags_in_section(_COMMENT, text)
    )
    bundle_tags = f"<{row}><{_BUNDLE_TAG}>", f"</{_BUNDLE_TAG}></{row}>"
    parser_input = _wrap_in_envelope(_escape_lower_case_tags(col("fitted_text")))
    return {
        "plain_text": _normalize_cdata(col("xml_text")),
        "packed_text": _pack_plain_records(col("plain_text"), row, tags),
        "unwieldy_text": when(may_exceed_parser_limits(text), escaped_text),
        "fitted_text": coalesce(
            restructure_xml(
                "unwieldy_text", bundle_tags, _FIELD_GROUP_TAG, _ANNEX_TAG, tags
            ),
            text,
        ),
        "tree": from_xml(parser_input, schema, _PARSER_OPTIONS),
        "file_status": status,
        "records": F.expr(records_sql),
    }


def _flatten_field_groups(record: str, tags: tuple[str, ...]) -> str:
    """Build SQL that merges a record's nested field groups into its top-level fields."""
    fields = (
        f"flatten(array_compact(array_append({record}.{_FIELD_GROUP_TAG}.{tag}, {record}.{tag}))) AS {tag}"
        for tag in tags
    )
    flattened = f"{record}.{_PACKED_TAG} AS {_PACKED_TAG}, {', '.join(fields)}, {record}.{_FIELD_GROUP_TAG} AS {_FIELD_GROUP_TAG}"
    return f"IF({record}.{_FIELD_GROUP_TAG} IS NULL, {record}, struct({flattened}))"


def _pack_plain_records(text: Column, row: str, tags: tuple[str, ...]) -> Column:
    """Pack consecutive plain records into a single element of delimited text.

    A plain record has only known fields, in order, containing no markup or delimiters. Nearly all
    records are plain, so the parser handles only a few elements per document. Balanced elements
    are replaced by a balanced element, so the parser still validates the overall structure.
    """
    whitespace = r"[ \t\r\n]*+"
    # Avoid a possessive quantifier on optional fields: Java would keep captures from failed matches.
    field_patterns = (rf"(?:<{tag}>([^<>&;\t]*+)</{tag}>{whitespace})?" for tag in tags)
    group_refs = "\t".join(f"${group}" for group in range(1, len(tags) + 1))
    start = f"<{row}><{_PACKED_TAG}>"
    end = f"</{_PACKED_TAG}></{row}>"
    record_pattern = f"<{row}>{whitespace}{''.join(field_patterns)}</{row}>{whitespace}"
    individually_packed = regexp_replace(text, record_pattern, start + group_refs + end)
    packed = regexp_replace(individually_packed, end + start, ";")
    return when(_can_be_rewritten(text), packed).otherwise(text)


def _can_be_rewritten(text: Column) -> Column:
    """Check for the root tag; without it, merged records could be mistaken for a single root."""
    return text.contains(f"<{ROOT_TAG}")


def _normalize_cdata(text: Column) -> Column:
    """Escape tags in CDATA sections so field content cannot be mistaken for a record."""
    return when(
        text.contains(_CDATA[0]), _escape_tags_in_section(_CDATA, text)
    ).otherwise(text)


def _escape_tags_in_section(delimiters: tuple[str, str], text: Column) -> Column:
    """Replace every ``<`` between the given delimiters with a placeholder.

    Each match resumes inside the section where the previous one ended, so this takes a single pass.
    """
    start, end = map(re.escape, delimiters)
    section_tail = f"[^<]*?{end}"
    skip_pattern = (
        f"(?:[^<]++|(?!{start}(?!{section_tail}))(?>{_NON_TAG_MARKUP_PATTERN}|<))*+"
    )
    into_next_section = rf"(?>\A|{section_tail}){skip_pattern}{start}"
    in_same_section = rf"(?!\A|{section_tail})"
    pattern = rf"(?s)\G((?:{into_next_section}|{in_same_section})[^<]*+)<"
    return regexp_replace(text, pattern, f"$1{_LESS_THAN_PLACEHOLDER}")


def _has_escaped_whitespace_outside_root(text: Column) -> Column:
    """Check for ``&#32;`` or CDATA outside the root, an error that the envelope would mask."""
    skip_pattern = rf"(?:[\s\x{{FEFF}}]|{_COMMENT_OR_PI_PATTERN})*+"
    before_root = text.rlike(rf"(?s)\A{skip_pattern}(?:&|<!\[CDATA\[)")
    ends_with_root = btrim(text, lit(" \t\r\n")).endswith(f"</{ROOT_TAG}>")
    return before_root | (
        ~ends_with_root & text.rlike(rf"(?s)(?:&#\w++;|\]\]>){skip_pattern}\z")
    )


def _has_bare_cdata_end(text: Column) -> Column:
    """Check for ``]]>`` outside CDATA, comments, processing instructions and attribute values."""
    tag_pattern = r"""<(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>"""
    skip_pattern = (
        rf"(?:[^<\]]++|\](?!\]>)|(?>{_NON_TAG_MARKUP_PATTERN})|{tag_pattern})*+"
    )
    return text.contains(_CDATA[1]) & text.rlike(rf"(?s)\A{skip_pattern}\]\]>")


def _escape_lower_case_tags(text: Column) -> Column:
    """Rewrite tags like ``<docno>`` as ``<docnodocno>`` to prevent case-insensitive matches."""
    pattern = rf"(?s)({_NON_TAG_MARKUP_PATTERN})|(</?)([A-Z]*+[a-z][A-Za-z]*+)"
    renamed = regexp_replace(text, pattern, "$1$2$3$3")
    return when(text.rlike("<[A-Z]*+[a-z]"), renamed).otherwise(text)


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap the document so its root and any other top-level content are parsed as children.

    Strips the byte-order mark and any valid XML declaration, so everything is parsed as XML 1.0.
    """
    prefixed = regexp_replace(
        text, rf"\A\x{{FEFF}}?(?:{_XML_DECLARATION_PATTERN})?", f"<{_ENVELOPE_TAG}>"
    )
    return concat(prefixed, lit(f"</{_ENVELOPE_TAG}>"))
