"""Restructure arbitrary XML documents to fit within the limits of Spark's XML parser.

The parser fails at 1,000 nesting levels, 1,000 attributes or a 0.5 MB attribute, and its run time
is quadratic in list length. All four limits depend only on tag positions. A single pass computes
each tag's depth: the number of start tags up to and including it, minus the end tags before it.

- The root's children are wrapped in bundles of several hundred, so the parser builds no long list.
- The children of a record with that many are likewise wrapped in *group* elements.
- Tags nested too deeply move to an *overflow* element after the root, ordered by depth. There each
  start tag is followed by its matching end tag, so the parser validates them all at depth one.
- The attributes of an oversized tag become text elements in an overflow element just before it.

Nothing is dropped, so the result is well-formed if and only if the input is.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, substring_index, when

DEEPEST_LEVEL = 900
LONGEST_TAG = 4000
CHILDREN_PER_BUNDLE = 500

_NAME = r"[^\s<>/!?=\x22\x27]++"
_VALUE = r"(?:\x22[^<\x22]*+\x22|\x27[^<\x27]*+\x27)"
_NO_TAGS = "(?:[^<]++|<[!?])*+"
_NEXT_ATTRIBUTE = rf"\G(\A{_NAME})?+\s++({_NAME})\s*+=\s*+({_VALUE})(?=[\s>])"


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether the document's tag count or tag length may require :func:`restructure_xml`."""
    has_many_tags = substring_index(text, "<", DEEPEST_LEVEL) != text
    return has_many_tags | text.rlike(rf"<{_NAME}\s[^<]{{{LONGEST_TAG}}}")


def restructure_xml(
    column: str,
    wrapper: tuple[str, str],
    group_tag: str,
    overflow_tag: str,
    fields: Sequence[str],
) -> Column:
    """Restructure the XML in ``column``, where every ``<`` must begin markup.

    ``wrapper`` is the opening and closing markup for each bundle of the root's children;
    ``group_tag`` and ``overflow_tag`` name the other added elements. Sorting the tags dominates the
    cost. Up to one record's worth of text-only ``fields`` after each tag is excluded from the sort,
    since these elements do not affect any other tag's depth.
    """
    self_closing_pattern = rf"<({_NAME})((?:[^<>/\x22\x27]++|{_VALUE})*+)/>"
    # pieces[0] is the prolog. Every other entry is a tag without its `<`, plus the content after it.
    text_field_pattern = rf"<({'|'.join(fields)})>[^<]*+</\2>"
    piece_pattern = (
        f"<({_NO_TAGS}(?:{text_field_pattern}{_NO_TAGS}){{0,{len(fields)}}}+)"
    )
    expanded_xml = f"regexp_replace({column}, r'{self_closing_pattern}', '<$1$2></$1>')"
    pieces = f"regexp_extract_all('<' || {expanded_xml}, r'{piece_pattern}', 1)"

    def tags_sql(is_end: bool, depth: str) -> str:
        indices = "sequence(0, size(pieces) - 1)"
        tag_indices = f"filter({indices}, at -> at > 0 AND startswith(pieces[at], '/') = {is_end})"
        return f"transform({tag_indices}, (at, rank) -> struct(at AS at, {depth} AS level))"

    def bundle_markers_sql(tags: str, is_boundary: str, side: int, text: str) -> str:
        bounds = f"filter(children, (child, rank) -> {is_boundary})"
        markers = f"transform({bounds}, child -> {_fragment_sql('0', 'child.at', side, repr(text))})"
        return _let("children", f"filter({tags}, tag -> tag.level = 2)", markers)

    section = f"IF(tag.level > {DEEPEST_LEVEL}, tag.level, 0)"
    size = CHILDREN_PER_BUNDLE
    is_bundle_end = f"(rank + 1) % {size} = 0 OR rank + 1 = size(children)"
    tag_text = _shorten_tag_sql("pieces[tag.at]", overflow_tag)
    fragments = f"""
        concat(transform(starts || ends, tag -> {_fragment_sql(section, "tag.at", 0, tag_text)}),
               {bundle_markers_sql("starts", f"rank % {size} = 0", -1, wrapper[0])},
               {bundle_markers_sql("ends", is_bundle_end, 1, wrapper[1])},
               {_group_markers_sql(group_tag)},
               array({_fragment_sql("1", "0", 0, f"'<{overflow_tag}>'")}))
    """
    # Reject multiple roots: they are malformed and would also make the parser build a long list.
    text = f"""
        IF(size(filter(starts, tag -> tag.level = 1)) <= 1,
           pieces[0] || concat_ws('', sort_array({fragments}).text) || '</{overflow_tag}>', '<')
    """
    with_ends = _let("ends", tags_sql(True, "at - 1 - 2 * rank"), text)
    with_tags = _let("starts", tags_sql(False, "2 * rank + 2 - at"), with_ends)
    return when(isnotnull(column), expr(_let("pieces", pieces, with_tags)))


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _fragment_sql(section: str, position: str, side: int, text: str) -> str:
    """Build SQL for a sortable text fragment. Section 0 is the document; the rest are overflow."""
    return f"struct({section} AS stratum, {position} AS place, {side} AS side, {text} AS text)"


def _group_markers_sql(group_tag: str) -> str:
    """Build SQL that chunks elements up to depth 3 and wraps each full chunk entirely at depth 3.

    The root and the record open before a depth-3 element and close after it, so its rank among the
    end tags is two less than among the start tags.
    """
    size = CHILDREN_PER_BUNDLE
    offsets = f"sequence(0, size(opened), {size})"
    are_siblings = f"size(array_remove(slice(opened, rank + 1, {size}).level, 3)) = 0"
    group_offsets = (
        f"filter({offsets}, rank -> rank + {size} <= size(opened) AND {are_siblings})"
    )
    start = _fragment_sql("0", "opened[rank].at", -1, f"'<{group_tag}>'")
    end = _fragment_sql(
        "0", f"get(closed, rank + {size} - 3).at", 1, f"'</{group_tag}>'"
    )
    markers = f"flatten(transform({group_offsets}, rank -> array({start}, {end})))"
    with_closed = _let("closed", "filter(ends, tag -> tag.level <= 3)", markers)
    return _let("opened", "filter(starts, tag -> tag.level <= 3)", with_closed)


def _shorten_tag_sql(piece: str, overflow_tag: str) -> str:
    """Build SQL that moves an oversized tag's attributes into a preceding overflow element.

    End tags with attributes and tags with duplicate attributes are left for the parser to reject.
    """
    names, values = (
        f"regexp_extract_all({piece}, r'{_NEXT_ATTRIBUTE}', {n})" for n in (2, 3)
    )
    # Element text can contain anything an attribute value can, except for `]]>`.
    element = "concat('<', name, '>', replace(value, '>', ' '), '</', name, '>')"
    elements = f"concat_ws('', zip_with({names}, {values}, (name, value) -> {element}))"
    stripped = f"regexp_replace({piece}, r'{_NEXT_ATTRIBUTE}', '$1')"
    return rf"""
        IF(octet_length({piece}) > {LONGEST_TAG} AND {piece} RLIKE r'\A{_NAME}\s'
               AND size(array_distinct({names})) = size({names}),
           concat('<{overflow_tag}>', {elements}, '</{overflow_tag}><', {stripped}), '<' || {piece})
    """
